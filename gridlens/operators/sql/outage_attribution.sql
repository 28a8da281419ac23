SELECT market_id, fuel_type, n_outages, gw_offline,
       CASE WHEN sum(gw_offline) OVER (PARTITION BY market_id) <> 0
            THEN gw_offline * 100.0 / sum(gw_offline) OVER (PARTITION BY market_id) END AS pct_of_offline
FROM (SELECT market_id, fuel_type, count(*) AS n_outages, coalesce(sum(capacity_mw), 0) / 1000.0 AS gw_offline
      FROM outage_latest
      WHERE outage_start < TIMESTAMP '2021-02-21 00:00:00'
        AND (outage_end IS NULL OR outage_end > TIMESTAMP '2021-02-10 00:00:00')
      GROUP BY market_id, fuel_type)
