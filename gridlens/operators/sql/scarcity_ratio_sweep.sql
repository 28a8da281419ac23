SELECT market_id, year, ratio, count(*) AS total_hours,
       count(*) FILTER (load_mw >= ratio * peak) AS scarcity_hours,
       round_even(count(*) FILTER (load_mw >= ratio * peak) * 100.0 / count(*) * 100, 0) / 100 AS scarcity_hours_pct
FROM (SELECT *, max(load_mw) OVER (PARTITION BY market_id, year) AS peak FROM system_load),
     (VALUES (0.60), (0.80), (0.90), (0.95)) r(ratio)
GROUP BY market_id, year, ratio
