SELECT market_id, date,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'coal'), 0) AS coal,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'hydro'), 0) AS hydro,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'natural_gas'), 0) AS natural_gas,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'nuclear'), 0) AS nuclear,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'other'), 0) AS other,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'solar'), 0) AS solar,
       coalesce(sum(generation_mwh) FILTER (fuel_type = 'wind'), 0) AS wind
FROM generation GROUP BY market_id, date
