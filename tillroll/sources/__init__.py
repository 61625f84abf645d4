"""Readers: CSV exports as text, daily JSON array files, text, Parquet, literal rows."""
