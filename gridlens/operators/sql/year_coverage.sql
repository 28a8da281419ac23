SELECT market_id, year, count(DISTINCT month) AS n_months, count(DISTINCT fuel_type) AS n_fuels
FROM generation GROUP BY market_id, year
