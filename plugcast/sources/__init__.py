"""Sources and sinks: Parquet tables, the JSON inventory and SQL databases."""
