SELECT market_code, area_name, market_ts_jst::DATE AS day, count(*) AS n_slots,
       avg(area_price_jpy_per_kwh) AS mean_price, min(area_price_jpy_per_kwh) AS min_price,
       max(area_price_jpy_per_kwh) AS max_price,
       sum(area_price_jpy_per_kwh * contracted_volume_kwh) / nullif(sum(contracted_volume_kwh), 0) AS weighted_price
FROM fact_spot JOIN dim_market USING (market_id) JOIN dim_area USING (area_id)
GROUP BY ALL
