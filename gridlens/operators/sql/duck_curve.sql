WITH profile AS (
    SELECT market_id, year, month, hour,
           CASE WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (12, 1, 2) THEN 'winter' ELSE 'shoulder' END AS season,
           avg(load_mw) AS avg_load_mw
    FROM system_load GROUP BY market_id, year, month, hour),
power AS (
    SELECT market_id, year, month,
           coalesce(sum(generation_mwh) FILTER (fuel_type = 'wind'), 0) / (24 * day(last_day(make_date(year, month, 1)))) AS w,
           coalesce(sum(generation_mwh) FILTER (fuel_type = 'solar'), 0) / (24 * day(last_day(make_date(year, month, 1)))) AS s
    FROM generation GROUP BY market_id, year, month),
net AS (
    SELECT p.*, coalesce(w, 0) AS avg_wind_mw, coalesce(s, 0) AS avg_solar_mw,
           p.avg_load_mw - coalesce(w, 0) - coalesce(s, 0) AS net_load_mw
    FROM profile p LEFT JOIN power USING (market_id, year, month)),
seasonal AS (
    SELECT market_id, year, season, hour, avg(avg_load_mw) AS avg_load_mw, avg(avg_wind_mw) AS avg_wind_mw,
           avg(avg_solar_mw) AS avg_solar_mw, avg(net_load_mw) AS net_load_mw
    FROM net GROUP BY market_id, year, season, hour)
SELECT market_id, year, hour, season, avg_load_mw, avg_wind_mw, avg_solar_mw, net_load_mw,
       min(net_load_mw) OVER w AS season_min_net_load,
       max(net_load_mw) FILTER (hour BETWEEN 17 AND 21) OVER w AS evening_peak_net_load,
       max(net_load_mw) FILTER (hour BETWEEN 17 AND 21) OVER w - min(net_load_mw) OVER w AS duck_curve_depth_mw
FROM seasonal
WINDOW w AS (PARTITION BY market_id, year, season)
