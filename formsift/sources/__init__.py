"""I/O for Parquet tables, CSV files and shared cluster storage."""
