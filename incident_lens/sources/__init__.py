"""Readers and writers: Parquet tables, uploaded CSV and workbook files, JSON Lines and GeoJSON sinks."""
