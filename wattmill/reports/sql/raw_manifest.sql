WITH files AS (SELECT DISTINCT ON (file_id) * FROM raw_files)
SELECT raw_relpath, source_name, biz_date, string_split(raw_relpath, '/')[-1] AS raw_filename,
       sha256(body) AS raw_sha256, octet_length(body)::BIGINT AS raw_size_bytes, fetched_at,
       count(*) OVER (PARTITION BY raw_relpath) AS n_fetches
FROM files
QUALIFY row_number() OVER (PARTITION BY raw_relpath ORDER BY fetched_at DESC, file_id DESC) = 1
