WITH released AS (
    SELECT market_id, release_date, fuel_label, col, replace(trim(cell), ',', '') AS cell_text
    FROM (UNPIVOT (SELECT market_id, release_date, fuel_label, COLUMNS('^[a-z]{3}_[0-9]{4}$') FROM report_series)
          ON COLUMNS('^[a-z]{3}_[0-9]{4}$') INTO NAME col VALUE cell)
),
given AS (
    SELECT market_id, release_date, CAST(strptime('1_' || col, '%d_%b_%Y') AS DATE) AS date, sum(TRY_CAST(cell_text AS DOUBLE) * 1000) AS mwh,
           CASE WHEN fuel_label IN ('coal', 'nuclear', 'wind') THEN fuel_label
                WHEN fuel_label = 'natural gas' THEN 'natural_gas' WHEN fuel_label = 'conventional hydroelectric' THEN 'hydro'
                WHEN fuel_label = 'all solar' THEN 'solar'
                WHEN fuel_label IN ('petroleum liquids', 'petroleum coke', 'other gases', 'biomass', 'wood and wood-derived fuels',
                                    'other biomass', 'other') THEN 'other' END AS fuel_type
    FROM released WHERE cell_text <> 'nan' AND TRY_CAST(cell_text AS DOUBLE) > 0 GROUP BY ALL
)
SELECT market_id, date, fuel_type, count(*) AS n_releases, min(release_date) AS first_release, max(release_date) AS latest_release,
       arg_min(mwh, release_date) AS first_mwh, arg_max(mwh, release_date) AS latest_mwh,
       round(100 * (arg_max(mwh, release_date) / arg_min(mwh, release_date) - 1), 3) AS change_pct
FROM given WHERE fuel_type IS NOT NULL GROUP BY market_id, date, fuel_type HAVING count(*) > 1
