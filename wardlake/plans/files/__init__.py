"""Ingestion of landed files: CSV exports, spreadsheets, archives and legacy backups."""
