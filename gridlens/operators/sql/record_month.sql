SELECT market_id, year, month, renewable_pct FROM share WHERE renewable_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY renewable_pct DESC, year, month) = 1
