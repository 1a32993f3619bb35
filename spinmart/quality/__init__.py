"""Data quality checks that gate a load, and diagnostic reports on its input."""
