WITH powers AS (SELECT asset_id, market_ts_jst AS ts, generation_kwh / 500 AS mw FROM fact_generation)
SELECT p.asset_id, count(*) AS n_slots, max(p.mw) AS peak_mw, avg(p.mw) / nullif(max(p.mw), 0) AS utilization,
       median(p.mw) AS median_mw, count(*) FILTER (b.mw = 0 AND p.mw > 0) AS n_starts,
       greatest(0, max(p.mw - b.mw)) AS max_rise_mw, greatest(0, max(b.mw - p.mw)) AS max_fall_mw
FROM powers p LEFT JOIN powers b ON b.asset_id = p.asset_id AND b.ts = p.ts - INTERVAL 30 MINUTE
GROUP BY p.asset_id
