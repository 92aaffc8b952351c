"""Source data quality checks and load audits."""
