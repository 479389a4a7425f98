WITH files AS (SELECT DISTINCT ON (file_id) * FROM raw_files),
paths AS (SELECT raw_relpath, list(sha256(body) ORDER BY fetched_at, file_id) AS hashes FROM files GROUP BY raw_relpath)
SELECT snapshot_id, raw_relpath, coalesce(len(hashes), 0) AS n_files, hashes[-1] AS current_sha256,
       CASE WHEN hashes IS NULL THEN 'absent'
            WHEN hashes[-1] = raw_sha256 THEN 'intact'
            WHEN list_contains(hashes, raw_sha256) THEN 'recoverable'
            ELSE 'overwritten' END AS status
FROM source_snapshot LEFT JOIN paths USING (raw_relpath)
