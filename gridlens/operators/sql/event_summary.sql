WITH b AS (
    SELECT market_id, hour, avg(load_mw) AS baseline_load_mw
    FROM system_load WHERE month = 2 AND year IN (2019, 2020) GROUP BY market_id, hour),
e AS (
    SELECT l.*, b.baseline_load_mw FROM system_load l LEFT JOIN b USING (market_id, hour)
    WHERE datetime >= TIMESTAMP '2021-02-10 00:00:00' AND datetime < TIMESTAMP '2021-02-21 00:00:00')
SELECT market_id, max(load_mw) AS peak_demand_mw, arg_min(datetime, (-load_mw, datetime)) AS peak_time,
       min(load_mw) AS min_demand_mw, avg(baseline_load_mw) AS avg_baseline_mw,
       max(load_mw - baseline_load_mw) AS max_surge_mw,
       CAST(sum(CAST(datetime BETWEEN TIMESTAMP '2021-02-11 02:00:00' AND TIMESTAMP '2021-02-19 12:00:00' AS INTEGER)) AS BIGINT) AS flagged_hours,
       count(*) AS event_rows
FROM e GROUP BY market_id
