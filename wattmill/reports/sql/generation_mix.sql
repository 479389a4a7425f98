WITH readings AS (
    SELECT (market_ts_jst - INTERVAL 30 MINUTE)::DATE AS day, area_name, coalesce(source_type, 'unknown') AS source_type,
           asset_id, generation_kwh
    FROM fact_generation JOIN dim_area USING (area_id) LEFT JOIN dim_asset USING (asset_id)
), levels AS (
    SELECT 'area_fuel' AS level, * FROM readings
    UNION ALL SELECT 'area', * REPLACE (NULL AS source_type) FROM readings
    UNION ALL SELECT 'fuel', * REPLACE (NULL AS area_name) FROM readings
    UNION ALL SELECT 'total', * REPLACE (NULL AS area_name, NULL AS source_type) FROM readings
), days AS (
    SELECT day, sum(generation_kwh) AS day_total FROM readings GROUP BY day
)
SELECT day, level, area_name, source_type, sum(generation_kwh) AS energy_kwh, count(DISTINCT asset_id) AS n_units,
       sum(generation_kwh) / nullif(max(day_total), 0) AS share
FROM levels JOIN days USING (day)
GROUP BY ALL
