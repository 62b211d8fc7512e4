"""Readers and writers for Parquet tables, CSV files, daily partitions and versioned stores."""
