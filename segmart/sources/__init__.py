"""Readers: Parquet tables, JDBC, JSON marts, CSV extracts, TSV dumps and text."""
