"""Reading inputs (snapshots, history, lookback windows, raw-file ingestion) and writing outputs."""
