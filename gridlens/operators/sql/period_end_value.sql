SELECT market_id, year, month, renewable_pct FROM share
QUALIFY row_number() OVER (PARTITION BY market_id, year ORDER BY month DESC) = 1
