"""Sources and sinks: CSV files, the paginated API, JDBC, Parquet and the warehouse."""
