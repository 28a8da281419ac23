WITH summer AS (
    SELECT *, CAST(year(datetime - INTERVAL 1 HOUR) AS INTEGER) AS year, month(datetime - INTERVAL 1 HOUR) AS month
    FROM filled_load WHERE month(datetime - INTERVAL 1 HOUR) BETWEEN 6 AND 9),
peaks AS (
    SELECT market_id, datetime FROM summer WHERE zone = 'TOTAL'
    QUALIFY row_number() OVER (PARTITION BY market_id, year, month ORDER BY load_mw DESC, datetime) = 1)
SELECT market_id, year, zone, count(*) AS n_peaks, avg(load_mw) AS coincident_mw,
       100 * avg(load_mw) / sum(avg(load_mw)) OVER (PARTITION BY market_id, year) AS share_pct
FROM summer JOIN peaks USING (market_id, datetime)
WHERE zone <> 'TOTAL'
GROUP BY market_id, year, zone
