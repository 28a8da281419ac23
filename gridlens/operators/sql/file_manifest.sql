WITH q AS (
    SELECT market_id,
           TRY_CAST(NULLIF(regexp_extract(regexp_replace(file_path, '^.*/', ''), '([0-9]{4})', 1), '') AS INTEGER) AS year,
           size_bytes
    FROM landing_files
    WHERE kind = 'load' AND lower(regexp_replace(file_path, '^.*/', '')) LIKE '%.xlsx'
      AND NOT starts_with(regexp_replace(file_path, '^.*/', ''), '.')
      AND NOT starts_with(regexp_replace(file_path, '^.*/', ''), '~$') AND size_bytes > 0)
SELECT m.market_id, CAST(y.year AS INTEGER) AS year, count(q.size_bytes) > 0 AS present,
       count(q.size_bytes) AS n_files, CAST(coalesce(sum(q.size_bytes), 0) AS BIGINT) AS total_bytes
FROM markets m CROSS JOIN range(2015, 2025) y(year)
LEFT JOIN q ON q.market_id = m.market_id AND q.year = y.year
GROUP BY m.market_id, y.year
