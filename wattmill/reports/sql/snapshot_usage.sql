WITH citations AS (
    SELECT snapshot_id, market_ts_jst FROM fact_spot
    UNION ALL SELECT snapshot_id, market_ts_jst FROM fact_intraday
    UNION ALL SELECT snapshot_id, market_ts_jst FROM fact_reserve
    UNION ALL SELECT snapshot_id, market_ts_jst FROM fact_intertie
    UNION ALL SELECT snapshot_id, market_ts_jst FROM fact_trunk
    UNION ALL SELECT snapshot_id, market_ts_jst FROM fact_generation
), cited AS (
    SELECT snapshot_id, count(*) AS n, min(market_ts_jst) AS min_ts_jst, max(market_ts_jst) AS max_ts_jst
    FROM citations
    GROUP BY snapshot_id
)
SELECT snapshot_id, source_name, (row_number() OVER versions)::INT AS version_no,
       lead(snapshot_id) OVER versions IS NOT NULL AS is_superseded, coalesce(n, 0) AS n_facts, min_ts_jst, max_ts_jst
FROM source_snapshot LEFT JOIN cited USING (snapshot_id)
WINDOW versions AS (PARTITION BY source_name, biz_date, raw_relpath ORDER BY fetched_at, snapshot_id)
