"""Output storage: catalog tables, data lake directories, merged tables and shared scratch space."""
