"""Readers and writers: Parquet tables, CSV, GeoJSON and GeoParquet boundaries, storage sizes."""
