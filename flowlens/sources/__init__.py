"""Inputs and outputs: Parquet table folders, lookup CSV snapshots, capture
trees of log files, country codes, and JDBC export and read-back."""
