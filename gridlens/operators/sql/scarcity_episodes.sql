WITH hours AS (
    SELECT market_id, datetime, max(load_mw) AS load_mw FROM judged_load WHERE zone = 'TOTAL' AND kind IS NULL GROUP BY ALL
),
scarce AS (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY market_id ORDER BY datetime)) AS run
    FROM (SELECT *, 0.9 * max(load_mw) OVER (PARTITION BY market_id, year(datetime)) AS threshold FROM hours)
    WHERE load_mw >= threshold
)
SELECT market_id, min(datetime) AS episode_start, max(datetime) AS episode_end, count(*) AS n_hours,
       max(load_mw) AS peak_mw, sum(load_mw - threshold) AS excess_mwh
FROM scarce GROUP BY market_id, run
