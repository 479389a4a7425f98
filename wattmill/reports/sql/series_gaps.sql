WITH readings AS (
    SELECT 'fact_intertie' AS table_name, 300e6 AS step, asset_id, market_ts_jst FROM fact_intertie
    UNION ALL SELECT 'fact_trunk', 1800e6, asset_id, market_ts_jst FROM fact_trunk
    UNION ALL SELECT 'fact_generation', 1800e6, asset_id, market_ts_jst FROM fact_generation
), pairs AS (
    SELECT *, lag(market_ts_jst) OVER (PARTITION BY table_name, asset_id ORDER BY market_ts_jst) AS previous_ts_jst
    FROM readings
)
SELECT table_name, asset_id, previous_ts_jst, market_ts_jst AS next_ts_jst,
       ceil((epoch_us(market_ts_jst) - epoch_us(previous_ts_jst)) / step)::BIGINT - 1 AS n_missing
FROM pairs
WHERE n_missing > 0
