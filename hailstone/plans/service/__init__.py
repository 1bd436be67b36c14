"""Service-wide metrics and data quality checks."""
