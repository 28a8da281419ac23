SELECT DISTINCT market_id, 'fuel' AS kind, fuel_type AS value FROM generation
UNION ALL SELECT DISTINCT market_id, 'zone', zone FROM load
