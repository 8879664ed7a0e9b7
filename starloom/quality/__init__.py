"""Data quality checks. Each check is read-only and returns its findings as a DataFrame."""
