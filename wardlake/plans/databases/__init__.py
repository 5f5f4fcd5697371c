"""Database ingestion jobs: windowed loads, full loads, per-unit histories, clones, backfills and merges."""
