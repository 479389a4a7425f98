WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, snapshot_id DESC) AS age,
           count(*) OVER (PARTITION BY source_name) AS n_all
    FROM source_snapshot
)
SELECT source_name, schema_signature, count(*) AS n_snapshots, min(biz_date) AS first_date, max(biz_date) AS last_date,
       count(*) / max(n_all) AS share,
       arg_min(coalesce(array_to_string(observed_columns, ','), ''), age) AS headers, min(age) = 1 AS is_current
FROM ranked
GROUP BY source_name, schema_signature
