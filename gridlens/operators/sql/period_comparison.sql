SELECT market_id, fuel_type,
       avg(pct_share) FILTER (year = 2015) AS share_a,
       avg(pct_share) FILTER (year = 2024) AS share_b,
       avg(pct_share) FILTER (year = 2024) - avg(pct_share) FILTER (year = 2015) AS change_ppts,
       sum(generation_mwh) FILTER (year = 2015) / 1e6 AS twh_a,
       sum(generation_mwh) FILTER (year = 2024) / 1e6 AS twh_b
FROM mix WHERE year IN (2015, 2024) GROUP BY market_id, fuel_type
