WITH RECURSIVE links AS (
    SELECT from_area_id AS a, to_area_id AS b FROM dim_asset WHERE asset_type = 'intertie'
    UNION SELECT to_area_id, from_area_id FROM dim_asset WHERE asset_type = 'intertie'
), reach(market_id, market_ts_jst, price, area_id, reached) AS (
    SELECT market_id, market_ts_jst, area_price_jpy_per_kwh, area_id, area_id FROM fact_spot
    UNION
    SELECT r.market_id, r.market_ts_jst, r.price, r.area_id, s.area_id
    FROM reach r
    JOIN links ON links.a = r.reached
    JOIN fact_spot s ON s.market_id = r.market_id AND s.market_ts_jst = r.market_ts_jst
                    AND s.area_id = links.b AND s.area_price_jpy_per_kwh = r.price
), labelled AS (
    SELECT market_id, market_ts_jst, price, area_id, min(reached) AS zone_area_id FROM reach GROUP BY ALL
)
SELECT market_id, market_ts_jst, zone_area_id, count(*) AS n_areas, price AS zone_price
FROM labelled
GROUP BY ALL
