WITH marked AS (
    SELECT area_id, market_ts_jst AS ts, block_reserve_rate_pct AS rate,
           (lag(block_reserve_rate_pct) OVER series < 8
            AND lag(market_ts_jst) OVER series = market_ts_jst - INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM fact_reserve
    WINDOW series AS (PARTITION BY area_id ORDER BY market_ts_jst)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY area_id ORDER BY ts) AS episode FROM marked WHERE rate < 8
), episodes AS (
    SELECT area_id, min(ts) AS first_ts_jst, max(ts) AS last_ts_jst, count(*) AS n_slots, min(rate) AS min_rate_pct
    FROM numbered
    GROUP BY area_id, episode
)
SELECT e.*,
       (SELECT max(area_price_jpy_per_kwh) FROM fact_spot s JOIN dim_market USING (market_id)
        WHERE market_code = 'spot' AND s.area_id = e.area_id
          AND s.market_ts_jst + INTERVAL 30 MINUTE BETWEEN first_ts_jst AND last_ts_jst) AS max_price,
       (SELECT coalesce(sum(g.generation_kwh), 0) FROM fact_generation g
        WHERE g.area_id = e.area_id AND g.market_ts_jst BETWEEN first_ts_jst AND last_ts_jst) AS generation_kwh,
       (SELECT count(DISTINCT asset_id) FROM fact_generation g
        WHERE g.area_id = e.area_id AND g.market_ts_jst BETWEEN first_ts_jst AND last_ts_jst
          AND g.generation_kwh > 0) AS n_running_units
FROM episodes e
