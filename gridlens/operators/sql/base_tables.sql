-- Base tables rebuilt from the raw landing tables, as DuckDB common table
-- expressions: merged load cells, the clean load table, the system-total
-- load, generation by month and fuel, monthly gas prices and latest outages.
cells AS (
    SELECT r.*,
           regexp_replace(source_file, '_rev[0-9]+(\.[^./]*)$', '\1') AS workbook
    FROM load_readings r
),
qualified_cells AS (
    SELECT c.*,
           CASE WHEN upper(trim(zone_header)) = 'TOTAL'
                  OR upper(trim(zone_header)) = upper(trim(m.market_code)) THEN 'TOTAL'
                WHEN upper(trim(zone_header)) = 'UPPER_VALLEY' THEN 'UVAL'
                WHEN upper(trim(zone_header)) = 'LOWER_VALLEY' THEN 'LVAL'
                WHEN upper(trim(zone_header)) = 'HIGH_PLAINS' THEN 'HPLN'
                WHEN upper(trim(zone_header)) = 'GULF_SHORE' THEN 'GULF'
                WHEN upper(trim(zone_header)) = 'NORTH_CENTRAL' THEN 'NCEN'
                WHEN upper(trim(zone_header)) = 'SOUTH_CENTRAL' THEN 'SCEN'
                WHEN upper(trim(zone_header)) = 'PIEDMONT' THEN 'PDMT'
                WHEN upper(trim(zone_header)) = 'DESERT' THEN 'DSRT'
                ELSE upper(trim(zone_header)) END AS zone
    FROM cells c LEFT JOIN markets m USING (market_id)
    WHERE TRY_CAST(NULLIF(regexp_extract(regexp_replace(workbook, '^.*/', ''), '([0-9]{4})', 1), '') AS INTEGER)
          BETWEEN 2015 AND 2024
),
merged_cells AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY market_id, workbook, sheet_row, zone_header
            ORDER BY received_at DESC, source_file DESC,
                     CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END DESC NULLS LAST,
                     time_text DESC NULLS LAST) AS rn
        FROM qualified_cells)
    WHERE rn = 1
),
timed_cells AS (
    SELECT *,
           regexp_matches(t0, '(^|\s)24:00$') AS is24,
           CASE WHEN regexp_matches(t0, '(^|\s)24:00$') THEN split_part(t0, ' ', 1) || ' 00:00' ELSE t0 END AS t1
    FROM (SELECT *, replace(trim(time_text), ' DST', '') AS t0 FROM merged_cells)
),
parsed_cells AS (
    SELECT *,
           CASE WHEN regexp_matches(t1, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
                  THEN try_strptime(t1, '%m/%d/%Y %H:%M')
                WHEN regexp_matches(t1, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                  THEN try_strptime(rpad(t1, 26, CASE WHEN length(t1) = 19 THEN '.000000' ELSE '0' END)[1:26],
                                    '%Y-%m-%d %H:%M:%S.%f')
           END AS ts
    FROM timed_cells
),
classified_cells AS (
    SELECT *,
           make_timestamp(CAST(round_even(epoch_us(ts) / 3600000000.0, 0) AS BIGINT) * 3600000000) AS datetime,
           CASE WHEN ts IS NULL THEN 'bad_time'
                WHEN load_mw IS NULL OR isnan(load_mw) THEN 'bad_value' END AS reason
    FROM parsed_cells
),
load AS (
    SELECT market_id, datetime,
           CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
           CAST(day(datetime) AS INTEGER) AS day, CAST(hour(datetime) AS INTEGER) AS hour,
           zone, load_mw
    FROM classified_cells WHERE reason IS NULL
),
load_rollover AS (
    SELECT market_id, ends AS datetime, CAST(year(ends) AS INTEGER) AS year, CAST(month(ends) AS INTEGER) AS month, zone, load_mw
    FROM (SELECT *, datetime + to_days(CASE WHEN is24 THEN 1 ELSE 0 END) AS ends FROM classified_cells WHERE reason IS NULL)
),
judged_load AS (
    SELECT *, CASE WHEN load_mw > 3 * typical_mw THEN 'high' WHEN typical_mw IS NULL OR load_mw < typical_mw / 3 THEN 'low' END AS kind
    FROM load_rollover
    LEFT JOIN (SELECT market_id, zone, year, month, median(load_mw) AS typical_mw FROM load_rollover WHERE load_mw > 0 AND NOT isnan(load_mw) GROUP BY ALL)
        USING (market_id, zone, year, month)
),
filled_load AS (
    SELECT market_id, zone, datetime + to_hours(step) AS datetime,
           CASE WHEN step = 0 THEN load_mw ELSE load_mw + (next_mw - load_mw) * step / apart END AS load_mw, step > 0 AS filled
    FROM (
        SELECT *, unnest(range(CASE WHEN apart <= 7 THEN apart ELSE 1 END)) AS step
        FROM (
            SELECT market_id, zone, datetime, avg(load_mw) AS load_mw, lead(avg(load_mw)) OVER w AS next_mw,
                   date_diff('hour', datetime, lead(datetime) OVER w) AS apart
            FROM judged_load WHERE kind IS NULL GROUP BY market_id, zone, datetime
            WINDOW w AS (PARTITION BY market_id, zone ORDER BY datetime)))
),
system_load AS (
    SELECT * FROM load WHERE zone = 'TOTAL'
),
report_rows AS (
    SELECT DISTINCT * FROM generation_reports
),
report_series AS (
    SELECT r.*, m.market_id,
           lower(trim(substr(trim(replace(r.description, '"', '')), length(m.region_label) + 3))) AS fuel_label
    FROM report_rows r JOIN markets m
      ON starts_with(trim(replace(r.description, '"', '')), m.region_label || ' :')
),
latest_series AS (
    SELECT * FROM report_series
    QUALIFY release_date = max(release_date) OVER (PARTITION BY market_id, fuel_label)
),
report_cells AS (
    SELECT market_id, fuel_label, col, replace(trim(cell), ',', '') AS cell_text
    FROM (UNPIVOT (SELECT market_id, fuel_label, COLUMNS('^[a-z]{3}_[0-9]{4}$') FROM latest_series)
          ON COLUMNS('^[a-z]{3}_[0-9]{4}$') INTO NAME col VALUE cell)
),
report_values AS (
    SELECT market_id, fuel_label,
           CAST(right(col, 4) AS INTEGER) AS year,
           CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], left(col, 3)) AS INTEGER) AS month,
           CASE WHEN regexp_matches(cell_text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(cell_text AS DOUBLE) END AS v
    FROM report_cells
),
generation_fuel AS (
    SELECT market_id, year, month,
           CASE fuel_label WHEN 'coal' THEN 'coal' WHEN 'natural gas' THEN 'natural_gas'
                WHEN 'nuclear' THEN 'nuclear' WHEN 'conventional hydroelectric' THEN 'hydro'
                WHEN 'wind' THEN 'wind' WHEN 'all solar' THEN 'solar'
                WHEN 'petroleum liquids' THEN 'other' WHEN 'petroleum coke' THEN 'other'
                WHEN 'other gases' THEN 'other' WHEN 'biomass' THEN 'other'
                WHEN 'wood and wood-derived fuels' THEN 'other' WHEN 'other biomass' THEN 'other'
                WHEN 'other' THEN 'other' END AS fuel_type,
           sum(v * 1000.0) AS generation_mwh
    FROM report_values WHERE v > 0
    GROUP BY 1, 2, 3, 4
    HAVING fuel_type IS NOT NULL
),
generation AS (
    SELECT market_id, make_date(year, month, 1) AS date, year, month, fuel_type, generation_mwh,
           round_even(generation_mwh * 100.0 / sum(generation_mwh) OVER (PARTITION BY market_id, year, month) * 10000, 0) / 10000
               AS pct_of_total_monthly
    FROM generation_fuel
),
daily_prices AS (
    SELECT DISTINCT hub_code,
           coalesce(try_strptime(day_text, '%Y-%m-%d'), try_strptime(day_text, '%m/%d/%Y'))::DATE AS day,
           CASE WHEN regexp_matches(trim(price_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price
    FROM gas_prices_daily
),
fuel_prices AS (
    SELECT hub_code, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
           max(day) AS date, avg(price) AS monthly_avg, min(price) AS monthly_min, max(price) AS monthly_max
    FROM daily_prices
    WHERE day IS NOT NULL AND price IS NOT NULL AND year(day) BETWEEN 2015 AND 2024
    GROUP BY 1, 2, 3
),
mix AS (
    SELECT *,
           lag(pct_share, 12) OVER w AS pct_share_prior_year,
           pct_share - lag(pct_share, 12) OVER w AS yoy_change_ppts,
           avg(pct_share) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12m_avg_pct
    FROM (
        SELECT market_id, year, month, make_date(year, month, 1) AS month_date, fuel_type,
               sum(generation_mwh) AS generation_mwh,
               sum(sum(generation_mwh)) OVER (PARTITION BY market_id, year, month) AS total_generation_mwh,
               round(sum(generation_mwh) * 100.0 / sum(sum(generation_mwh)) OVER (PARTITION BY market_id, year, month), 3) AS pct_share
        FROM generation GROUP BY market_id, year, month, fuel_type)
    WINDOW w AS (PARTITION BY market_id, fuel_type ORDER BY year, month)
),
share AS (
    SELECT *,
           lag(renewable_pct, 12) OVER w AS renewable_pct_prior_year,
           renewable_pct - lag(renewable_pct, 12) OVER w AS renewable_yoy_change
    FROM (
        SELECT market_id, year, month, make_date(year, month, 1) AS month_date,
               max(total_generation_mwh) AS total_generation_mwh,
               coalesce(sum(generation_mwh) FILTER (fuel_type IN ('wind', 'solar')), 0) AS renewable_mwh,
               coalesce(sum(generation_mwh) FILTER (fuel_type = 'wind'), 0) AS wind_mwh,
               coalesce(sum(generation_mwh) FILTER (fuel_type = 'solar'), 0) AS solar_mwh,
               coalesce(sum(generation_mwh) FILTER (fuel_type = 'natural_gas'), 0) AS gas_mwh,
               coalesce(sum(generation_mwh) FILTER (fuel_type = 'coal'), 0) AS coal_mwh,
               round(coalesce(sum(generation_mwh) FILTER (fuel_type IN ('wind', 'solar')), 0) * 100.0 / max(total_generation_mwh), 3) AS renewable_pct,
               round(coalesce(sum(generation_mwh) FILTER (fuel_type = 'solar'), 0) * 100.0 / max(total_generation_mwh), 3) AS solar_pct,
               round(coalesce(sum(generation_mwh) FILTER (fuel_type = 'wind'), 0) * 100.0 / max(total_generation_mwh), 3) AS wind_pct
        FROM mix GROUP BY market_id, year, month)
    WINDOW w AS (PARTITION BY market_id ORDER BY year, month)
),
annual_share AS (
    SELECT market_id, year, avg(renewable_pct) AS renewable_pct, count(renewable_pct) AS n_months
    FROM share GROUP BY market_id, year
),
outage_latest AS (
    SELECT outage_id, market_id, unit_name,
           CASE lower(trim(fuel_label)) WHEN 'natural gas' THEN 'natural_gas' WHEN 'gas' THEN 'natural_gas'
                WHEN 'coal' THEN 'coal' WHEN 'nuclear' THEN 'nuclear' WHEN 'wind' THEN 'wind'
                WHEN 'solar' THEN 'solar' WHEN 'hydro' THEN 'hydro' ELSE 'other' END AS fuel_type,
           capacity_mw, outage_start, outage_end, cause, reported_at
    FROM outages
    QUALIFY row_number() OVER (PARTITION BY outage_id
        ORDER BY reported_at DESC, CASE WHEN isnan(capacity_mw) THEN NULL ELSE capacity_mw END DESC NULLS LAST) = 1
)
