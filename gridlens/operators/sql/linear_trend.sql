SELECT market_id, count(*) AS n,
       regr_slope(renewable_pct, t) AS slope, regr_intercept(renewable_pct, t) AS intercept,
       regr_slope(renewable_pct, t) * 12 AS slope_per_year,
       CASE WHEN var_pop(renewable_pct) > power(1e-10 * abs(avg(renewable_pct)), 2)
            AND var_pop(t) > power(1e-10 * abs(avg(t)), 2) THEN power(corr(renewable_pct, t), 2) END AS r2
FROM (SELECT *, CAST((year - 2015) * 12 + month AS DOUBLE) AS t FROM share WHERE renewable_pct IS NOT NULL)
GROUP BY market_id
