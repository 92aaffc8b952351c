"""Raw data ingestion: CSV import, constraint enforcement and the staging refresh."""
