WITH readings AS (
    SELECT metadata['plant_code'] AS plant_code, (market_ts_jst - INTERVAL 30 MINUTE)::DATE AS day,
           market_ts_jst, asset_id, generation_kwh AS kwh
    FROM fact_generation JOIN dim_asset USING (asset_id)
), summed AS (
    SELECT *, sum(kwh) OVER (PARTITION BY plant_code, market_ts_jst) AS at_time,
           sum(kwh) OVER (PARTITION BY asset_id, day) AS of_unit
    FROM readings
    WHERE plant_code IS NOT NULL
)
SELECT plant_code, day, count(DISTINCT asset_id) AS n_units, sum(kwh) AS energy_kwh, max(at_time) / 500 AS peak_mw,
       max(of_unit) / nullif(sum(kwh), 0) AS top_unit_share
FROM summed
GROUP BY ALL
