"""Load and validate landed API responses from external services."""
