"""Default values shared by warehouse jobs."""

REPORTING_START = "2024-01-01"
