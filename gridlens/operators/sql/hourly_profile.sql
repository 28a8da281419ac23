SELECT market_id, year, month, hour,
       CASE WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (12, 1, 2) THEN 'winter' ELSE 'shoulder' END AS season,
       avg(load_mw) AS avg_load_mw
FROM system_load GROUP BY market_id, year, month, hour
