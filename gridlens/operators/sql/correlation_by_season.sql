SELECT market_id, season, count(*) AS n,
       CASE WHEN var_pop(renewable_pct) FILTER (implied_wholesale_price_proxy IS NOT NULL)
                 > power(1e-10 * abs(avg(renewable_pct) FILTER (implied_wholesale_price_proxy IS NOT NULL)), 2)
             AND var_pop(implied_wholesale_price_proxy) FILTER (renewable_pct IS NOT NULL)
                 > power(1e-10 * abs(avg(implied_wholesale_price_proxy) FILTER (renewable_pct IS NOT NULL)), 2)
            THEN corr(implied_wholesale_price_proxy, renewable_pct) END AS r
FROM (SELECT s.*, CASE WHEN s.month IN (6, 7, 8) THEN 'summer' WHEN s.month IN (12, 1, 2) THEN 'winter' ELSE 'shoulder' END AS season,
             p.monthly_avg * 17.5 AS implied_wholesale_price_proxy
      FROM share s JOIN markets m USING (market_id)
      JOIN fuel_prices p ON p.hub_code = m.hub_code AND p.year = s.year AND p.month = s.month)
GROUP BY market_id, season
