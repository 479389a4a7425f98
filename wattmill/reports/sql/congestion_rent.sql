WITH prices AS (
    SELECT area_id, market_ts_jst AS start_ts_jst, area_price_jpy_per_kwh AS price
    FROM fact_spot JOIN dim_market USING (market_id)
    WHERE market_code = 'spot'
), rents AS (
    SELECT asset_id, market_ts_jst::DATE AS day, actual_flow_mw * 1000 / 12 * (b.price - a.price) AS rent
    FROM fact_intertie LEFT JOIN dim_asset USING (asset_id)
    LEFT JOIN prices a ON a.area_id = from_area_id AND a.start_ts_jst = time_bucket(INTERVAL 30 MINUTE, market_ts_jst)
    LEFT JOIN prices b ON b.area_id = to_area_id AND b.start_ts_jst = time_bucket(INTERVAL 30 MINUTE, market_ts_jst)
)
SELECT asset_id, day, count(*) AS n_rows, count(rent) AS n_priced,
       coalesce(sum(rent) FILTER (rent > 0), 0) AS gain_jpy, coalesce(sum(-rent) FILTER (rent < 0), 0) AS loss_jpy
FROM rents
GROUP BY ALL
