"""Data sources and sinks: CSV exports, versioned Parquet tables and databases."""
