WITH d AS (
    SELECT market_id, year, season, hour,
           avg(net_load_mw) AS net_load_mw
    FROM (SELECT p.market_id, p.year, p.month, p.hour, p.season,
                 p.avg_load_mw - coalesce(w, 0) - coalesce(s, 0) AS net_load_mw
          FROM (SELECT market_id, year, month, hour,
                       CASE WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (12, 1, 2) THEN 'winter' ELSE 'shoulder' END AS season,
                       avg(load_mw) AS avg_load_mw
                FROM system_load GROUP BY market_id, year, month, hour) p
          LEFT JOIN (SELECT market_id, year, month,
                            coalesce(sum(generation_mwh) FILTER (fuel_type = 'wind'), 0) / (24 * day(last_day(make_date(year, month, 1)))) AS w,
                            coalesce(sum(generation_mwh) FILTER (fuel_type = 'solar'), 0) / (24 * day(last_day(make_date(year, month, 1)))) AS s
                     FROM generation GROUP BY market_id, year, month) g USING (market_id, year, month))
    GROUP BY market_id, year, season, hour)
SELECT market_id, year,
       max(net_load_mw) FILTER (hour BETWEEN 17 AND 21) - min(net_load_mw) AS depth_mw,
       (max(net_load_mw) FILTER (hour BETWEEN 17 AND 21) - min(net_load_mw)) / 1000 AS depth_gw
FROM d WHERE season = 'summer' GROUP BY market_id, year
