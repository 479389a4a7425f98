SELECT asset_id, time_bucket(INTERVAL 30 MINUTE, market_ts_jst) AS start_ts_jst, count(*) AS n_rows,
       avg(actual_flow_mw) AS mean_mw, min(actual_flow_mw) AS min_mw, max(actual_flow_mw) AS max_mw,
       sum(greatest(actual_flow_mw, 0)) / 12 AS forward_mwh, sum(greatest(-actual_flow_mw, 0)) / 12 AS reverse_mwh
FROM fact_intertie
GROUP BY ALL
