"""Readers for the casework system: Parquet extracts, the live database and shared lookup files."""
