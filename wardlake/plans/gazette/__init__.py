"""Pipelines for the city and federal gazettes, audit court cases, and the daily digest built from them."""
