WITH days AS (
    SELECT asset_id, (market_ts_jst - INTERVAL 30 MINUTE)::DATE AS day, count(*) AS n_slots,
           sum(generation_kwh) AS slot_sum_kwh,
           arg_max(daily_total_kwh, market_ts_jst) FILTER (daily_total_kwh IS NOT NULL) AS published_kwh
    FROM fact_generation
    GROUP BY ALL
)
SELECT *, CASE WHEN published_kwh IS NULL THEN 'no_total'
               WHEN n_slots <> 48 THEN 'incomplete'
               WHEN abs(slot_sum_kwh - published_kwh) > 0.5 THEN 'mismatch'
               ELSE 'ok' END AS status
FROM days
