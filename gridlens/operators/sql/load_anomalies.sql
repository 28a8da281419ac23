SELECT market_id, zone, datetime, load_mw, typical_mw, kind FROM judged_load WHERE kind IS NOT NULL
