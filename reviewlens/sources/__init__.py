"""Readers that conform raw inputs (Parquet, JSON lines, CSV, message feeds) to fixed schemas."""
