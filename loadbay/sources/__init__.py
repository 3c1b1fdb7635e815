"""Data sources: Parquet files, landing folders, staged CSV files and database tables."""
