WITH day_ahead AS (
    SELECT market_ts_jst, arg_min(system_price_jpy_per_kwh, area_id) AS price
    FROM fact_spot JOIN dim_market USING (market_id)
    WHERE market_code = 'spot'
    GROUP BY market_ts_jst
), spreads AS (
    SELECT market_code, hour(market_ts_jst)::INT AS hour_of_day, average_price_jpy_per_kwh - price AS spread
    FROM fact_intraday JOIN dim_market USING (market_id) JOIN day_ahead USING (market_ts_jst)
)
SELECT market_code, hour_of_day, count(*) AS n_slots, count(*) FILTER (spread > 0) AS n_above,
       avg(spread) AS mean_spread, avg(abs(spread)) AS mean_abs_spread
FROM spreads
GROUP BY ALL
