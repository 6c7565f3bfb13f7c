"""Data sources: a folder of Parquet tables, the live database or a folder of dumps."""
