WITH pairs AS (
    SELECT asset_id, market_ts_jst AS t0, flow_mw AS v0,
           lead(market_ts_jst) OVER line AS t1, lead(flow_mw) OVER line AS v1
    FROM fact_trunk
    WINDOW line AS (PARTITION BY asset_id ORDER BY market_ts_jst)
), filled AS (
    SELECT *, unnest(range(t0 + INTERVAL 30 MINUTE, t1, INTERVAL 30 MINUTE)) AS t FROM pairs
)
SELECT asset_id, t AS market_ts_jst, v0 AS carried_mw,
       v0 + (v1 - v0) * (epoch_us(t) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) AS interpolated_mw,
       count(*) OVER (PARTITION BY asset_id, t0) AS gap_slots
FROM filled
