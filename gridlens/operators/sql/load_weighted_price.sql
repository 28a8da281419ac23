WITH by_day AS (
    SELECT hub_code, day, avg(price) AS price FROM daily_prices
    WHERE price IS NOT NULL AND year(day) BETWEEN 2015 AND 2024 GROUP BY ALL
),
priced AS (
    SELECT l.market_id, l.year, l.month, l.load_mw, p.price * 17.5 AS price
    FROM (SELECT s.*, CAST(datetime AS DATE) AS load_day, hub_code FROM system_load s JOIN markets USING (market_id)) l
    ASOF JOIN by_day p ON l.hub_code = p.hub_code AND l.load_day >= p.day
)
SELECT market_id, year, month, count(*) AS n_hours, sum(load_mw) AS energy_mwh, sum(load_mw * price) AS cost_usd, avg(price) AS avg_price,
       sum(load_mw * price) / nullif(sum(load_mw), 0) AS load_weighted_price
FROM priced GROUP BY ALL
