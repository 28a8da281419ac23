SELECT market_id, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (UNPIVOT (SELECT market_id, renewable_pct, wind_pct, solar_pct FROM share)
      ON renewable_pct, wind_pct, solar_pct INTO NAME column_name VALUE v)
WHERE v IS NOT NULL GROUP BY market_id, column_name
