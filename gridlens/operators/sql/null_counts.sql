SELECT 'markets' AS table_name, column_name, count(*) FILTER (v) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM markets) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'load_readings' AS table_name, column_name, count(*) FILTER (v) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM load_readings) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'generation_reports' AS table_name, column_name, count(*) FILTER (v) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM generation_reports) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'gas_prices_daily' AS table_name, column_name, count(*) FILTER (v) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM gas_prices_daily) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'outages' AS table_name, column_name, count(*) FILTER (v) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM outages) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'landing_files' AS table_name, column_name, count(*) FILTER (v) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM landing_files) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
