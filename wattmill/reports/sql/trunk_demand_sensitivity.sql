WITH pairs AS (
    SELECT asset_id, flow_mw AS y, area_demand_mw AS x
    FROM fact_trunk t
    JOIN fact_reserve r ON r.area_id = t.area_id AND r.market_ts_jst = t.market_ts_jst + INTERVAL 30 MINUTE
)
SELECT asset_id, count(*) AS n_pairs,
       CASE WHEN min(x) < max(x) THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept_mw,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM pairs
GROUP BY asset_id
