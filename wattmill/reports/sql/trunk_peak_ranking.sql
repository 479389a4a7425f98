WITH peaks AS (
    SELECT area_name, voltage_kv, date_trunc('month', market_ts_jst)::DATE AS month, asset_id, asset_code,
           max(abs(flow_mw)) AS peak_mw, first(market_ts_jst ORDER BY abs(flow_mw) DESC, market_ts_jst) AS peak_ts_jst,
           avg(abs(flow_mw)) AS mean_abs_mw
    FROM fact_trunk JOIN dim_area USING (area_id) JOIN dim_asset USING (asset_id)
    GROUP BY ALL
)
SELECT area_name, voltage_kv, month, (row_number() OVER ranking)::INT AS place,
       asset_code, peak_mw, peak_ts_jst, mean_abs_mw
FROM peaks
WINDOW ranking AS (PARTITION BY area_name, voltage_kv, month ORDER BY peak_mw DESC, asset_code, asset_id)
QUALIFY place <= 10
