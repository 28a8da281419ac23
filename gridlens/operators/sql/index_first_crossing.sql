WITH s AS (
    SELECT s.market_id, s.year, scarcity_hours, a.renewable_pct
    FROM (SELECT market_id, year, count(*) FILTER (load_mw >= 0.9 * peak) AS scarcity_hours
          FROM (SELECT *, max(load_mw) OVER (PARTITION BY market_id, year) AS peak FROM system_load)
          GROUP BY market_id, year) s
    JOIN annual_share a USING (market_id, year)),
c AS (
    SELECT c.market_id, c.year,
           CASE WHEN total_spring_hours > 0 THEN round_even(curtailment_risk_hours * 100.0 / total_spring_hours * 100, 0) / 100 END
               AS curtailment_risk_pct
    FROM (SELECT l.market_id, l.year,
                 count(*) FILTER (month IN (3, 4, 5) AND load_mw <= q.p10) AS curtailment_risk_hours,
                 count(*) FILTER (month IN (3, 4, 5)) AS total_spring_hours
          FROM system_load l JOIN (SELECT market_id, year, quantile_cont(load_mw, 0.10) AS p10 FROM system_load GROUP BY 1, 2) q
            USING (market_id, year)
          GROUP BY l.market_id, l.year) c
    JOIN annual_share a USING (market_id, year)),
r AS (
    SELECT market_id, year, renewable_pct,
           round_even((CASE WHEN base_s <> 0 THEN scarcity_hours / base_s END
                       - CASE WHEN base_c <> 0 THEN curtailment_risk_pct / base_c END) * 1000, 0) / 1000 AS rai
    FROM (SELECT s.*, c.curtailment_risk_pct,
                 avg(scarcity_hours) FILTER (s.year IN (2015, 2016, 2017)) OVER (PARTITION BY s.market_id) AS base_s,
                 avg(curtailment_risk_pct) FILTER (s.year IN (2015, 2016, 2017)) OVER (PARTITION BY s.market_id) AS base_c
          FROM s JOIN c USING (market_id, year))),
pick AS (
    SELECT market_id, min(year) FILTER (rai < 0) AS neg_year, max(year) AS last_year
    FROM r WHERE rai IS NOT NULL GROUP BY market_id)
SELECT p.market_id, p.neg_year IS NOT NULL AS turned_negative, r.year, r.rai AS revenue_adequacy_index, r.renewable_pct
FROM pick p JOIN r ON r.market_id = p.market_id AND r.year = coalesce(p.neg_year, p.last_year)
