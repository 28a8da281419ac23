SELECT m.market_id, f.fuel_type, h.hour_start, count(o.outage_id) AS n_active, coalesce(sum(o.capacity_mw), 0) AS offline_mw
FROM markets m
CROSS JOIN (SELECT unnest(['coal', 'hydro', 'natural_gas', 'nuclear', 'other', 'solar', 'wind']) AS fuel_type) f
CROSS JOIN (SELECT TIMESTAMP '2021-02-10 00:00:00' + INTERVAL (i) HOUR AS hour_start FROM range(264) t(i)) h
LEFT JOIN outage_latest o
  ON o.market_id = m.market_id AND o.fuel_type = f.fuel_type AND o.outage_start < h.hour_start + INTERVAL 1 HOUR
 AND (o.outage_end IS NULL OR o.outage_end > h.hour_start)
GROUP BY ALL
