SELECT s.*,
       CASE WHEN s.month IN (6, 7, 8) THEN 'summer' WHEN s.month IN (12, 1, 2) THEN 'winter' ELSE 'shoulder' END AS season,
       CAST(s.month IN (6, 7, 8, 12, 1, 2) AS INTEGER) AS peak_season_flag,
       p.monthly_avg AS henry_hub_price, p.monthly_max AS henry_hub_max, p.monthly_min AS henry_hub_min,
       p.monthly_avg * 17.5 AS implied_wholesale_price_proxy
FROM share s JOIN markets m USING (market_id)
JOIN fuel_prices p ON p.hub_code = m.hub_code AND p.year = s.year AND p.month = s.month
