WITH prices AS (
    SELECT area_id, market_ts_jst AS start_ts_jst, area_price_jpy_per_kwh AS price
    FROM fact_spot JOIN dim_market USING (market_id)
    WHERE market_code = 'spot'
), reserve AS (
    SELECT area_id, market_ts_jst - INTERVAL 30 MINUTE AS start_ts_jst, area_demand_mw, block_reserve_rate_pct
    FROM fact_reserve
), generation AS (
    SELECT area_id, market_ts_jst - INTERVAL 30 MINUTE AS start_ts_jst, sum(generation_kwh) / 500 AS generation_mw
    FROM fact_generation
    GROUP BY ALL
), flows AS (
    SELECT asset_id, from_area_id, to_area_id, time_bucket(INTERVAL 30 MINUTE, market_ts_jst) AS start_ts_jst,
           avg(actual_flow_mw) AS mw
    FROM fact_intertie JOIN dim_asset USING (asset_id)
    WHERE from_area_id IS NOT NULL AND to_area_id IS NOT NULL
    GROUP BY ALL
), imports AS (
    SELECT area_id, start_ts_jst, sum(mw) AS net_import_mw
    FROM (SELECT to_area_id AS area_id, start_ts_jst, mw FROM flows
          UNION ALL SELECT from_area_id, start_ts_jst, -mw FROM flows)
    GROUP BY ALL
)
SELECT area_name, start_ts_jst, price AS area_price, area_demand_mw AS demand_mw,
       block_reserve_rate_pct AS reserve_rate_pct, generation_mw, net_import_mw
FROM prices
FULL JOIN reserve USING (area_id, start_ts_jst)
FULL JOIN generation USING (area_id, start_ts_jst)
FULL JOIN imports USING (area_id, start_ts_jst)
JOIN dim_area USING (area_id)
