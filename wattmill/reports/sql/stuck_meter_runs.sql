WITH readings AS (
    SELECT 'fact_intertie' AS table_name, 5 AS step, asset_id, market_ts_jst AS ts, actual_flow_mw AS flow_mw
    FROM fact_intertie
    UNION ALL SELECT 'fact_trunk', 30, asset_id, market_ts_jst, flow_mw FROM fact_trunk
), marked AS (
    SELECT *, (lag(flow_mw) OVER line = flow_mw AND lag(ts) OVER line + to_minutes(step) = ts) IS NOT TRUE AS starts
    FROM readings
    WINDOW line AS (PARTITION BY table_name, asset_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY table_name, asset_id ORDER BY ts) AS run FROM marked
)
SELECT table_name, asset_id, min(ts) AS first_ts_jst, max(ts) AS last_ts_jst, count(*) AS n_rows, flow_mw
FROM numbered
WHERE flow_mw <> 0
GROUP BY table_name, asset_id, run, flow_mw
HAVING sum(step) >= 180
