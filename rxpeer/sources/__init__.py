"""Sources and sinks: Parquet tables, raw CSV text lines and CSV reports."""
