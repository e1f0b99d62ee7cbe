"""Sources and sinks: stored parquet tables, raw CSV text, the report CSV file."""
