SELECT * FROM outage_latest
