SELECT market_id, fuel_type, count(*) AS months,
       round(sum(generation_mwh) / 1e6, 2) AS total_twh, round(avg(pct_of_total_monthly), 2) AS avg_monthly_share_pct
FROM generation GROUP BY market_id, fuel_type
