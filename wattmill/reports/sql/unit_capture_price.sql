WITH prices AS (
    SELECT area_id, market_ts_jst AS start_ts_jst, area_price_jpy_per_kwh AS price
    FROM fact_spot JOIN dim_market USING (market_id)
    WHERE market_code = 'spot'
), readings AS (
    SELECT asset_id, area_id, market_ts_jst - INTERVAL 30 MINUTE AS start_ts_jst, generation_kwh AS kwh
    FROM fact_generation
)
SELECT asset_id, date_trunc('month', start_ts_jst)::DATE AS month, sum(kwh) AS energy_kwh,
       coalesce(sum(kwh) FILTER (price IS NOT NULL), 0) AS priced_kwh, coalesce(sum(kwh * price), 0) AS revenue_jpy,
       sum(kwh * price) / nullif(sum(kwh) FILTER (price IS NOT NULL), 0) AS capture_price, avg(price) AS mean_price
FROM readings LEFT JOIN prices USING (area_id, start_ts_jst)
GROUP BY ALL
