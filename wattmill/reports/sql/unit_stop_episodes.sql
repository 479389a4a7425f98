WITH marked AS (
    SELECT asset_id, market_ts_jst AS ts, generation_kwh AS kwh,
           (lag(generation_kwh) OVER series = 0
            AND lag(market_ts_jst) OVER series = market_ts_jst - INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM fact_generation
    WINDOW series AS (PARTITION BY asset_id ORDER BY market_ts_jst)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY asset_id ORDER BY ts) AS episode FROM marked WHERE kwh = 0
), stops AS (
    SELECT asset_id, min(ts) AS first_ts_jst, max(ts) AS last_ts_jst, count(*) AS n_slots
    FROM numbered
    GROUP BY asset_id, episode
)
SELECT s.*, b.generation_kwh AS kwh_before, a.generation_kwh AS kwh_after
FROM stops s
LEFT JOIN fact_generation b ON b.asset_id = s.asset_id AND b.market_ts_jst = first_ts_jst - INTERVAL 30 MINUTE
LEFT JOIN fact_generation a ON a.asset_id = s.asset_id AND a.market_ts_jst = last_ts_jst + INTERVAL 30 MINUTE
