WITH reversals AS (
    SELECT asset_id, market_ts_jst, market_ts_jst AS reversed_at
    FROM fact_intertie
    WHERE actual_flow_mw <> 0
    QUALIFY sign(actual_flow_mw) <> lag(sign(actual_flow_mw)) OVER (PARTITION BY asset_id ORDER BY market_ts_jst)
)
SELECT asset_id, market_ts_jst::DATE AS day, count(*) FILTER (actual_flow_mw > 0) AS n_forward,
       count(*) FILTER (actual_flow_mw < 0) AS n_reverse, count(*) FILTER (actual_flow_mw = 0) AS n_idle,
       count(reversed_at) AS n_reversals, min(reversed_at) AS first_reversal_jst
FROM fact_intertie LEFT JOIN reversals USING (asset_id, market_ts_jst)
GROUP BY ALL
