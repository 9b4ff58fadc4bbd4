"""Sources and sinks: delivered files, large exports, relational databases and published Parquet tables."""
