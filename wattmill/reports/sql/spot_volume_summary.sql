WITH slots AS (
    SELECT * FROM fact_spot JOIN dim_market USING (market_id)
    QUALIFY area_id = min(area_id) OVER (PARTITION BY market_id, market_ts_jst)
), periods AS (
    SELECT *, 'month' AS period_kind, date_trunc('month', market_ts_jst)::DATE AS period_start FROM slots
    UNION ALL
    SELECT *, 'fiscal_year', make_date(year(market_ts_jst) - (month(market_ts_jst) < 4)::INT, 4, 1) FROM slots
)
SELECT market_code, period_kind, period_start, count(*) AS n_slots, sum(sell_bid_volume_kwh) AS sell_bid_kwh,
       sum(buy_bid_volume_kwh) AS buy_bid_kwh, sum(contracted_volume_kwh) AS contracted_kwh,
       sum(contracted_volume_kwh * system_price_jpy_per_kwh) AS turnover_jpy
FROM periods
GROUP BY ALL
