WITH b AS (
    SELECT market_id, hour, avg(load_mw) AS baseline_load_mw
    FROM system_load WHERE month = 2 AND year IN (2019, 2020) GROUP BY market_id, hour),
e AS (
    SELECT l.*, b.baseline_load_mw FROM system_load l LEFT JOIN b USING (market_id, hour)
    WHERE datetime >= TIMESTAMP '2021-02-10 00:00:00' AND datetime < TIMESTAMP '2021-02-21 00:00:00')
SELECT market_id, datetime, year, month, day, hour, load_mw AS demand_mw, baseline_load_mw,
       load_mw - baseline_load_mw AS demand_surge_mw,
       CAST(datetime BETWEEN TIMESTAMP '2021-02-11 02:00:00' AND TIMESTAMP '2021-02-19 12:00:00' AS INTEGER) AS outage_period_flag,
       max(load_mw) OVER (PARTITION BY market_id) AS peak_demand_in_period,
       min(load_mw) OVER (PARTITION BY market_id) AS min_demand_in_period,
       avg(baseline_load_mw) OVER (PARTITION BY market_id) AS avg_baseline
FROM e
