SELECT c.market_id, c.year, curtailment_risk_hours, total_spring_hours,
       CASE WHEN total_spring_hours > 0 THEN round_even(curtailment_risk_hours * 100.0 / total_spring_hours * 100, 0) / 100 END
           AS curtailment_risk_pct,
       a.renewable_pct
FROM (SELECT l.market_id, l.year,
             count(*) FILTER (month IN (3, 4, 5) AND load_mw <= q.p10) AS curtailment_risk_hours,
             count(*) FILTER (month IN (3, 4, 5)) AS total_spring_hours
      FROM system_load l JOIN (SELECT market_id, year, quantile_cont(load_mw, 0.10) AS p10 FROM system_load GROUP BY ALL) q
        USING (market_id, year)
      GROUP BY l.market_id, l.year) c
JOIN annual_share a USING (market_id, year)
