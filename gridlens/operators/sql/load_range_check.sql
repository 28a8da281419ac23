SELECT market_id, min(load_mw) AS min_load, max(load_mw) AS max_load, avg(load_mw) AS avg_load,
       count(*) FILTER (load_mw < 0) AS negative_values, count(*) FILTER (load_mw > 90000) AS extreme_values
FROM system_load GROUP BY market_id
