"""Sources and sinks: CSV, Parquet and JDBC readers, Parquet and CSV writers, run folders."""
