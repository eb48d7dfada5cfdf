"""Data sources and sinks: Parquet folders, export files, the catalog and stored results."""
