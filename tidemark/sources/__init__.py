"""Declared raw schemas, readers (Parquet, CSV) and sinks (CSV reports, mart tables, views)."""
