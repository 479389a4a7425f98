WITH prices AS (
    SELECT market_code, market_ts_jst, area_code, area_name, area_price_jpy_per_kwh AS price
    FROM fact_spot JOIN dim_market USING (market_id) JOIN dim_area USING (area_id)
)
SELECT market_code, date_trunc('month', market_ts_jst)::DATE AS month, a.area_name AS area_a, b.area_name AS area_b,
       count(*) AS n_slots, count(*) FILTER (a.price <> b.price) AS n_split,
       count(*) FILTER (a.price > b.price) AS n_a_higher,
       avg(abs(a.price - b.price)) AS mean_abs_spread, max(abs(a.price - b.price)) AS max_abs_spread
FROM prices a JOIN prices b USING (market_code, market_ts_jst)
WHERE a.area_code < b.area_code
GROUP BY ALL
