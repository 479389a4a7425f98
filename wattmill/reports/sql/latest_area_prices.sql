SELECT area_name, market_ts_jst, area_price_jpy_per_kwh
FROM fact_spot JOIN dim_area USING (area_id) JOIN dim_market USING (market_id)
WHERE market_code = 'spot'
ORDER BY market_ts_jst DESC, display_order, area_id
LIMIT 48
