SELECT area_name, market_ts_jst, block_reserve_rate_pct, raw_sha256, raw_relpath
FROM fact_reserve JOIN dim_area USING (area_id) JOIN source_snapshot USING (snapshot_id)
WHERE area_name = '東京'
ORDER BY market_ts_jst DESC
LIMIT 96
