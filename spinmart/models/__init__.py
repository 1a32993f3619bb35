"""Table definitions and transformations for the warehouse, lake and hourly star schemas."""
