"""Data sources and sinks: Parquet, wide CSV files, the SQL catalog and JDBC."""
