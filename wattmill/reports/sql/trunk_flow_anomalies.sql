WITH judged AS (
    SELECT asset_id, market_ts_jst, flow_mw, count(*) OVER history AS n_history, avg(flow_mw) OVER history AS mean_mw,
           stddev_samp(flow_mw) OVER history AS stddev_mw,
           min(flow_mw) OVER history < max(flow_mw) OVER history AS varies
    FROM fact_trunk
    WINDOW history AS (
        PARTITION BY asset_id ORDER BY epoch_us(market_ts_jst) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (varies), (flow_mw - mean_mw) / stddev_mw AS z_score
FROM judged
WHERE n_history >= 24 AND varies AND abs(flow_mw - mean_mw) > 5 * stddev_mw
