SELECT market_id, zone, datetime, load_mw, filled FROM filled_load
