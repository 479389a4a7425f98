SELECT market_ts_jst, market_id, open_price_jpy_per_kwh, high_price_jpy_per_kwh, low_price_jpy_per_kwh,
       close_price_jpy_per_kwh, average_price_jpy_per_kwh, total_contracted_volume_kwh, contract_count
FROM fact_intraday
WHERE market_ts_jst >= TIMESTAMP '2024-03-30'
ORDER BY market_ts_jst DESC, market_id
LIMIT 500
