SELECT m.market_id, coalesce(a, 0) AS mwh_a, coalesce(b, 0) AS mwh_b,
       coalesce(b, 0) - coalesce(a, 0) AS change_mwh,
       CASE WHEN coalesce(a, 0) <> 0 THEN (coalesce(b, 0) / a - 1) * 100 END AS growth_pct
FROM markets m LEFT JOIN (
    SELECT market_id, sum(generation_mwh) FILTER (year = 2019) AS a, sum(generation_mwh) FILTER (year = 2024) AS b
    FROM generation WHERE fuel_type = 'solar' GROUP BY market_id) g USING (market_id)
