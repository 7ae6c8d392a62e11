"""Cross-warehouse data quality checks to run on raw tables before loading."""
