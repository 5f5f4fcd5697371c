"""Readers for raw data lake tables, databases and file formats exported by health systems."""
