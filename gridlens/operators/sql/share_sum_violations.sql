SELECT market_id, year, month, round(sum(pct_of_total_monthly), 1) AS total_pct
FROM generation GROUP BY market_id, year, month HAVING abs(sum(pct_of_total_monthly) - 100) > 2
