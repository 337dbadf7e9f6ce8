"""Table writers: all-or-nothing Parquet tables and JDBC targets."""
