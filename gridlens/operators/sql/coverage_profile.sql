SELECT 'generation' AS table_name, min(date)::TIMESTAMP AS earliest, max(date)::TIMESTAMP AS latest,
       count(*) AS row_count, count(DISTINCT year) AS distinct_years FROM generation
UNION ALL SELECT 'load', min(datetime), max(datetime), count(*), count(DISTINCT year) FROM load
UNION ALL SELECT 'fuel_prices', min(date)::TIMESTAMP, max(date)::TIMESTAMP, count(*), count(DISTINCT year) FROM fuel_prices
UNION ALL SELECT 'event_load', min(datetime), max(datetime), count(*), count(DISTINCT year)
          FROM load WHERE month = 2 AND year IN (2019, 2020, 2021)
