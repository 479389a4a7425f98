SELECT market_ts_jst, area_name, asset_id, asset_name, voltage_kv, flow_mw
FROM fact_trunk JOIN dim_area USING (area_id) JOIN dim_asset USING (asset_id)
WHERE area_name = '東京' AND market_ts_jst BETWEEN TIMESTAMP '2024-03-15' AND TIMESTAMP '2024-04-01 12:00:00'
ORDER BY market_ts_jst DESC, display_order, asset_name, asset_code, asset_id
LIMIT 2000
