"""Load plans: ETL jobs that load raw input into star-schema tables."""
