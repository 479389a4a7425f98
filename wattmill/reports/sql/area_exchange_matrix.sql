SELECT market_ts_jst::DATE AS day, if(actual_flow_mw > 0, a.area_name, b.area_name) AS sender,
       if(actual_flow_mw > 0, b.area_name, a.area_name) AS receiver,
       sum(abs(actual_flow_mw) / 12) AS energy_mwh, count(DISTINCT asset_id) AS n_lines
FROM fact_intertie JOIN dim_asset USING (asset_id)
JOIN dim_area a ON a.area_id = from_area_id
JOIN dim_area b ON b.area_id = to_area_id
WHERE actual_flow_mw <> 0 AND from_area_id <> to_area_id
GROUP BY ALL
