SELECT market_id, year, month,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'wind'), 0) / (24 * day(last_day(make_date(year, month, 1)))) AS avg_wind_mw,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'solar'), 0) / (24 * day(last_day(make_date(year, month, 1)))) AS avg_solar_mw
FROM generation GROUP BY market_id, year, month
