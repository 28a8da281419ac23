SELECT market_id, year, quantile_cont(load_mw, 0.10) AS p10_load_mw FROM system_load GROUP BY market_id, year
