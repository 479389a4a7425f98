SELECT market_ts_jst, nullif(area_name, '') AS area_name, nullif(asset_code, '') AS asset_code,
       nullif(asset_name, '') AS asset_name, nullif(source_type, '') AS source_type,
       generation_kwh, daily_total_kwh, updated_at_jst
FROM fact_generation JOIN dim_area USING (area_id) JOIN dim_asset USING (asset_id)
