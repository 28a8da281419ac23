SELECT s.market_id, s.year, total_hours, scarcity_hours, annual_peak_mw, avg_load_mw,
       round_even(scarcity_hours * 100.0 / total_hours * 100, 0) / 100 AS scarcity_hours_pct, a.renewable_pct
FROM (SELECT market_id, year, count(*) AS total_hours, count(*) FILTER (load_mw >= 0.9 * peak) AS scarcity_hours,
             max(load_mw) AS annual_peak_mw, avg(load_mw) AS avg_load_mw
      FROM (SELECT *, max(load_mw) OVER (PARTITION BY market_id, year) AS peak FROM system_load)
      GROUP BY market_id, year) s
JOIN annual_share a USING (market_id, year)
