SELECT 'generation' AS table_name, count(*) AS row_count FROM generation
UNION ALL SELECT 'load', count(*) FROM load
UNION ALL SELECT 'fuel_prices', count(*) FROM fuel_prices
UNION ALL SELECT 'event_load', count(*) FROM load WHERE month = 2 AND year IN (2019, 2020, 2021)
