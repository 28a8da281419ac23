SELECT market_id, coalesce(bool_or(renewable_pct >= 50), false) AS crossed,
       CAST(min(year * 100 + month) FILTER (renewable_pct >= 50) // 100 AS INTEGER) AS first_year,
       CAST(min(year * 100 + month) FILTER (renewable_pct >= 50) % 100 AS INTEGER) AS first_month,
       max(renewable_pct) AS max_renewable_pct
FROM share GROUP BY market_id
