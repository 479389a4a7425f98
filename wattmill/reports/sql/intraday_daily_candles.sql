WITH slots AS (
    SELECT market_id, market_ts_jst AS ts, open_price_jpy_per_kwh AS o, high_price_jpy_per_kwh AS h,
           low_price_jpy_per_kwh AS l, close_price_jpy_per_kwh AS c, average_price_jpy_per_kwh AS a,
           total_contracted_volume_kwh AS volume, contract_count
    FROM fact_intraday
)
SELECT market_id, ts::DATE AS day, first(o ORDER BY ts) AS open_price, max(h) AS high_price, min(l) AS low_price,
       last(c ORDER BY ts) AS close_price, sum(volume) AS volume_kwh, sum(contract_count)::BIGINT AS n_contracts,
       sum(a * volume) / nullif(sum(volume), 0) AS weighted_price,
       count(*) FILTER (NOT (o BETWEEN l AND h AND c BETWEEN l AND h AND a BETWEEN l AND h)) AS n_inconsistent
FROM slots
GROUP BY ALL
