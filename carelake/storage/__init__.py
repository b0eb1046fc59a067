"""Writing, merging and reading the Parquet tables of a lake."""
