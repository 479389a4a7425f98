WITH firsts AS (
    SELECT source_name, run_mode,
           floor((epoch_us(fetched_at) - epoch_us(biz_date - INTERVAL 9 HOUR)) / 60e6)::BIGINT AS minutes
    FROM raw_files
    QUALIFY row_number() OVER (PARTITION BY source_name, biz_date, raw_relpath ORDER BY fetched_at, file_id) = 1
)
SELECT source_name, run_mode, count(*) AS n_files, count(*) FILTER (minutes > 2880) AS n_late,
       list(minutes ORDER BY minutes)[(count(*) * 50 + 99) // 100] AS p50_minutes,
       list(minutes ORDER BY minutes)[(count(*) * 95 + 99) // 100] AS p95_minutes,
       max(minutes) AS max_minutes
FROM firsts
GROUP BY source_name, run_mode
