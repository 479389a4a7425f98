SELECT market_ts_jst, area_name, system_price_jpy_per_kwh, area_price_jpy_per_kwh,
       sell_bid_volume_kwh, buy_bid_volume_kwh, contracted_volume_kwh
FROM fact_spot JOIN dim_area USING (area_id) JOIN dim_market USING (market_id)
WHERE market_code = 'spot' AND market_ts_jst BETWEEN TIMESTAMP '2024-03-25' AND TIMESTAMP '2024-04-01'
