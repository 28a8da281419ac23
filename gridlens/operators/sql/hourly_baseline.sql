SELECT market_id, hour, avg(load_mw) AS baseline_load_mw, count(*) AS n
FROM system_load WHERE month = 2 AND year IN (2019, 2020) GROUP BY market_id, hour
