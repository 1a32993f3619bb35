"""PySpark star-schema ETL, data quality checks and analytics for music streaming logs."""
