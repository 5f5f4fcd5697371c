"""The curated layer: typed, deduplicated tables built from the staging tables, and their data quality tests."""
