"""Data quality checks for station rows, municipal sheets and candidate names."""
