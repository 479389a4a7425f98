SELECT market_ts_jst, area_name, asset_id, asset_code, asset_name, source_type,
       generation_kwh, daily_total_kwh, updated_at_jst
FROM fact_generation JOIN dim_area USING (area_id) JOIN dim_asset USING (asset_id)
WHERE '1号機' IN (asset_name, asset_code)
ORDER BY market_ts_jst DESC, display_order, asset_name, asset_code, asset_id
LIMIT 5000
