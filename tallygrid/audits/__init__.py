"""Data quality checks for source tables, delivered files and published reports. Each returns its findings as rows."""
