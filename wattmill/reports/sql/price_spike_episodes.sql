WITH marked AS (
    SELECT market_id, area_id, market_ts_jst AS ts, area_price_jpy_per_kwh AS price,
           (lag(area_price_jpy_per_kwh) OVER series >= 30
            AND lag(market_ts_jst) OVER series = market_ts_jst - INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM fact_spot
    WINDOW series AS (PARTITION BY market_id, area_id ORDER BY market_ts_jst)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY market_id, area_id ORDER BY ts) AS episode FROM marked WHERE price >= 30
)
SELECT market_id, area_id, min(ts) AS first_ts_jst, max(ts) AS last_ts_jst, count(*) AS n_slots,
       max(price) AS peak_price, first(ts ORDER BY price DESC, ts) AS peak_ts_jst, avg(price) AS mean_price
FROM numbered
GROUP BY market_id, area_id, episode
