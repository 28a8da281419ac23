WITH s AS (
    SELECT s.market_id, s.year, total_hours, scarcity_hours, annual_peak_mw, avg_load_mw,
           round_even(scarcity_hours * 100.0 / total_hours * 100, 0) / 100 AS scarcity_hours_pct, a.renewable_pct
    FROM (SELECT market_id, year, count(*) AS total_hours, count(*) FILTER (load_mw >= 0.9 * peak) AS scarcity_hours,
                 max(load_mw) AS annual_peak_mw, avg(load_mw) AS avg_load_mw
          FROM (SELECT *, max(load_mw) OVER (PARTITION BY market_id, year) AS peak FROM system_load)
          GROUP BY market_id, year) s
    JOIN annual_share a USING (market_id, year)),
c AS (
    SELECT c.market_id, c.year, curtailment_risk_hours,
           CASE WHEN total_spring_hours > 0 THEN round_even(curtailment_risk_hours * 100.0 / total_spring_hours * 100, 0) / 100 END
               AS curtailment_risk_pct
    FROM (SELECT l.market_id, l.year,
                 count(*) FILTER (month IN (3, 4, 5) AND load_mw <= q.p10) AS curtailment_risk_hours,
                 count(*) FILTER (month IN (3, 4, 5)) AS total_spring_hours
          FROM system_load l JOIN (SELECT market_id, year, quantile_cont(load_mw, 0.10) AS p10 FROM system_load GROUP BY 1, 2) q
            USING (market_id, year)
          GROUP BY l.market_id, l.year) c
    JOIN annual_share a USING (market_id, year)),
j AS (
    SELECT s.*, c.curtailment_risk_hours, c.curtailment_risk_pct,
           avg(scarcity_hours) FILTER (s.year IN (2015, 2016, 2017)) OVER (PARTITION BY s.market_id) AS base_s,
           avg(curtailment_risk_pct) FILTER (s.year IN (2015, 2016, 2017)) OVER (PARTITION BY s.market_id) AS base_c
    FROM s JOIN c USING (market_id, year))
SELECT market_id, year, total_hours, scarcity_hours, annual_peak_mw, avg_load_mw, scarcity_hours_pct, renewable_pct,
       curtailment_risk_hours, curtailment_risk_pct,
       CASE WHEN base_s <> 0 THEN scarcity_hours / base_s END AS scarcity_index,
       CASE WHEN base_c <> 0 THEN curtailment_risk_pct / base_c END AS curtailment_index,
       round_even((CASE WHEN base_s <> 0 THEN scarcity_hours / base_s END
                   - CASE WHEN base_c <> 0 THEN curtailment_risk_pct / base_c END) * 1000, 0) / 1000 AS revenue_adequacy_index
FROM j
