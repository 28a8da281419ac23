SELECT file_path, market_id,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(file_path, '^.*/', ''), '([0-9]{4})', 1), '') AS INTEGER) AS year,
       coalesce(lower(regexp_replace(file_path, '^.*/', '')) LIKE '%.xlsx'
         AND NOT starts_with(regexp_replace(file_path, '^.*/', ''), '.')
         AND NOT starts_with(regexp_replace(file_path, '^.*/', ''), '~$')
         AND size_bytes > 0
         AND TRY_CAST(NULLIF(regexp_extract(regexp_replace(file_path, '^.*/', ''), '([0-9]{4})', 1), '') AS INTEGER) BETWEEN 2015 AND 2024,
         false) AS qualified
FROM landing_files WHERE kind = 'load'
