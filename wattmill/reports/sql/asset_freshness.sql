WITH readings AS (
    SELECT 'intertie' AS asset_type, asset_id, market_ts_jst AS ts, actual_flow_mw AS main_value FROM fact_intertie
    UNION ALL SELECT 'trunk_line', asset_id, market_ts_jst, flow_mw FROM fact_trunk
    UNION ALL SELECT 'generation_unit', asset_id, market_ts_jst, generation_kwh FROM fact_generation
), newest AS (
    SELECT *, (epoch_us(max(ts) OVER (PARTITION BY asset_type)) - epoch_us(ts)) // 60000000 AS minutes_behind
    FROM readings
    QUALIFY ts = max(ts) OVER (PARTITION BY asset_type, asset_id)
)
SELECT asset_id, asset_type, asset_code, ts AS last_ts_jst, main_value, minutes_behind,
       ts IS NULL OR minutes_behind > 1440 AS is_stale
FROM dim_asset LEFT JOIN newest USING (asset_type, asset_id)
WHERE asset_type IN ('intertie', 'trunk_line', 'generation_unit')
