WITH members AS (
    SELECT *, sum(area_demand_mw) OVER pool AS demand, sum(area_supply_mw) OVER pool AS supply
    FROM fact_reserve
    WINDOW pool AS (PARTITION BY market_ts_jst, block_no)
)
SELECT market_ts_jst, block_no, count(*) AS n_areas, max(demand) AS demand_sum_mw, max(supply) AS supply_sum_mw,
       bool_and(abs(block_demand_mw - demand) <= 0.5) AS demand_ok,
       bool_and(abs(block_supply_mw - supply) <= 0.5) AS supply_ok,
       bool_and(block_demand_mw <> 0
                AND abs(block_reserve_rate_pct - 100 * block_reserve_mw / block_demand_mw) <= 0.01) AS rate_ok
FROM members
GROUP BY market_ts_jst, block_no
