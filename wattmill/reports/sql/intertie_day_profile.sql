SELECT asset_name, market_ts_jst, actual_flow_mw
FROM fact_intertie JOIN dim_asset USING (asset_id)
WHERE asset_type = 'intertie' AND asset_code = 'ヴァルダ連系線' AND market_ts_jst::DATE = DATE '2024-03-31'
ORDER BY market_ts_jst
