SELECT market_ts_jst, asset_id, asset_name, origin.area_name AS from_area, destination.area_name AS to_area,
       actual_flow_mw
FROM fact_intertie JOIN dim_asset USING (asset_id)
LEFT JOIN dim_area origin ON origin.area_id = from_area_id
LEFT JOIN dim_area destination ON destination.area_id = to_area_id
