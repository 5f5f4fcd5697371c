"""Writers for partitioned tables, keyed tables and explicitly named files."""
