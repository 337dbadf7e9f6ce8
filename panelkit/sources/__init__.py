"""Readers for the job inputs: Parquet tables, JDBC, SQL and the panel REST API."""
