"""Table scans, schemas and storage: Parquet tables, CSV exports and the stats CSV."""
