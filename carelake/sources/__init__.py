"""Readers for the four feeds, stored as Parquet tables or as CSV files in a landing folder."""
