"""Data sources and sinks: Parquet tables, delivered files, relational views and CSV reports."""
