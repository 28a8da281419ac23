"""Structured Streaming jobs that keep base tables current as deliveries
arrive: load cells, generation releases and outage reports."""
