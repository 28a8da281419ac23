WITH parts AS (
    SELECT market_id, fuel_type, CAST(y AS INTEGER) AS year, outage_end IS NULL AS open, coalesce(capacity_mw, 0) AS mw,
           epoch(least(coalesce(outage_end, TIMESTAMP '2025-01-01'), make_timestamp(y + 1, 1, 1, 0, 0, 0))
                 - greatest(outage_start, make_timestamp(y, 1, 1, 0, 0, 0))) / 3600 AS hours
    FROM outage_latest, range(2015, 2025) AS years(y)
)
SELECT market_id, fuel_type, year, count(*) FILTER (NOT open) AS n_outages,
       coalesce(sum(hours) FILTER (NOT open), 0) AS outage_hours, coalesce(sum(mw * hours) FILTER (NOT open), 0) AS lost_mwh,
       count(*) FILTER (open) AS open_outages, coalesce(sum(mw * hours) FILTER (open), 0) AS open_lost_mwh
FROM parts WHERE hours > 0 GROUP BY ALL
