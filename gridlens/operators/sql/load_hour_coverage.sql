SELECT market_id, zone, year, count(*) AS n_rows, count(DISTINCT datetime) AS distinct_hours,
       count(*) - count(DISTINCT datetime) AS repeated_hours
FROM load GROUP BY market_id, zone, year
