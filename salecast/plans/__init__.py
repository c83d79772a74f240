"""End-to-end jobs composed of sources and operators: ingest, refresh, training, backtests and forecasts."""
