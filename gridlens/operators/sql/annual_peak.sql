SELECT market_id, year, max(load_mw) AS annual_peak_mw FROM system_load GROUP BY market_id, year
