"""Data lake monitoring: app usage, table freshness, costs, scheduled runs and warehouse builds."""
