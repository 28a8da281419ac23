WITH hours AS (
    SELECT market_id, datetime, load_mw,
           least(floor(10 * load_mw / max(load_mw) OVER (PARTITION BY market_id, year(datetime - INTERVAL 1 HOUR))), 9) AS level
    FROM filled_load WHERE zone = 'TOTAL'),
offline AS (
    SELECT h.market_id, h.datetime, sum(o.capacity_mw) AS mw
    FROM hours h JOIN outage_latest o
      ON o.market_id = h.market_id AND o.outage_start < h.datetime AND o.outage_end > h.datetime - INTERVAL 1 HOUR
    WHERE o.outage_end > o.outage_start
    GROUP BY ALL)
SELECT market_id, CAST(level AS INTEGER) AS level, count(*) AS n_hours, avg(coalesce(mw, 0)) AS avg_offline_mw,
       max(coalesce(mw, 0)) AS max_offline_mw, 100 * sum(coalesce(mw, 0)) / sum(load_mw) AS offline_pct
FROM hours LEFT JOIN offline USING (market_id, datetime)
GROUP BY market_id, level
