SELECT market_ts_jst, area_name, block_no, block_reserve_rate_pct, block_reserve_mw,
       area_reserve_mw, area_demand_mw, area_supply_mw
FROM fact_reserve JOIN dim_area USING (area_id)
WHERE market_ts_jst <= TIMESTAMP '2024-04-01'
ORDER BY market_ts_jst DESC, display_order, area_id
LIMIT 1234
