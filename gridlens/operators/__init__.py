"""DataFrame operators.  Each takes and returns lazy DataFrames keyed by
``market_id``; none of them collects data to the driver."""
