WITH snapshots AS (SELECT snapshot_id FROM source_snapshot), markets AS (SELECT market_id FROM dim_market),
assets AS (SELECT asset_id FROM dim_asset), areas AS (SELECT area_id FROM dim_area),
checked(table_name, column_name, n_checked, orphans) AS (
    SELECT 'dim_asset', 'area_id', count(area_id), list(area_id) FILTER (area_id NOT IN (FROM areas))
    FROM dim_asset WHERE area_id IS NOT NULL
    UNION ALL
    SELECT 'dim_asset', 'from_area_id', count(from_area_id), list(from_area_id) FILTER (from_area_id NOT IN (FROM areas))
    FROM dim_asset WHERE from_area_id IS NOT NULL
    UNION ALL
    SELECT 'dim_asset', 'to_area_id', count(to_area_id), list(to_area_id) FILTER (to_area_id NOT IN (FROM areas))
    FROM dim_asset WHERE to_area_id IS NOT NULL
    UNION ALL
    SELECT 'fact_spot', 'snapshot_id', count(snapshot_id), list(snapshot_id) FILTER (snapshot_id NOT IN (FROM snapshots))
    FROM fact_spot
    UNION ALL
    SELECT 'fact_spot', 'market_id', count(market_id), list(market_id) FILTER (market_id NOT IN (FROM markets))
    FROM fact_spot
    UNION ALL
    SELECT 'fact_spot', 'area_id', count(area_id), list(area_id) FILTER (area_id NOT IN (FROM areas))
    FROM fact_spot
    UNION ALL
    SELECT 'fact_intraday', 'snapshot_id', count(snapshot_id), list(snapshot_id) FILTER (snapshot_id NOT IN (FROM snapshots))
    FROM fact_intraday
    UNION ALL
    SELECT 'fact_intraday', 'market_id', count(market_id), list(market_id) FILTER (market_id NOT IN (FROM markets))
    FROM fact_intraday
    UNION ALL
    SELECT 'fact_reserve', 'snapshot_id', count(snapshot_id), list(snapshot_id) FILTER (snapshot_id NOT IN (FROM snapshots))
    FROM fact_reserve
    UNION ALL
    SELECT 'fact_reserve', 'area_id', count(area_id), list(area_id) FILTER (area_id NOT IN (FROM areas))
    FROM fact_reserve
    UNION ALL
    SELECT 'fact_intertie', 'snapshot_id', count(snapshot_id), list(snapshot_id) FILTER (snapshot_id NOT IN (FROM snapshots))
    FROM fact_intertie
    UNION ALL
    SELECT 'fact_intertie', 'asset_id', count(asset_id), list(asset_id) FILTER (asset_id NOT IN (FROM assets))
    FROM fact_intertie
    UNION ALL
    SELECT 'fact_trunk', 'snapshot_id', count(snapshot_id), list(snapshot_id) FILTER (snapshot_id NOT IN (FROM snapshots))
    FROM fact_trunk
    UNION ALL
    SELECT 'fact_trunk', 'asset_id', count(asset_id), list(asset_id) FILTER (asset_id NOT IN (FROM assets))
    FROM fact_trunk
    UNION ALL
    SELECT 'fact_trunk', 'area_id', count(area_id), list(area_id) FILTER (area_id NOT IN (FROM areas))
    FROM fact_trunk
    UNION ALL
    SELECT 'fact_generation', 'snapshot_id', count(snapshot_id), list(snapshot_id) FILTER (snapshot_id NOT IN (FROM snapshots))
    FROM fact_generation
    UNION ALL
    SELECT 'fact_generation', 'asset_id', count(asset_id), list(asset_id) FILTER (asset_id NOT IN (FROM assets))
    FROM fact_generation
    UNION ALL
    SELECT 'fact_generation', 'area_id', count(area_id), list(area_id) FILTER (area_id NOT IN (FROM areas))
    FROM fact_generation
)
SELECT table_name, column_name, n_checked, coalesce(len(orphans), 0) AS n_orphans,
       coalesce(len(list_distinct(orphans)), 0) AS n_missing_ids, list_min(orphans) AS min_missing_id
FROM checked
