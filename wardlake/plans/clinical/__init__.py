"""Care episode reports, and data quality and timeliness checks for visit records."""
