SELECT market_id, CAST(row_number() OVER (PARTITION BY market_id ORDER BY load_mw DESC, datetime) AS INTEGER) AS rank,
       datetime, load_mw
FROM system_load QUALIFY rank <= 10
