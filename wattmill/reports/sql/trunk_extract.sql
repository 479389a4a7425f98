SELECT market_ts_jst, area_name, asset_id, asset_name, voltage_kv, flow_mw
FROM fact_trunk JOIN dim_area USING (area_id) JOIN dim_asset USING (asset_id)
