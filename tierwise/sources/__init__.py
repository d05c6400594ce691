"""I/O for tables, CSV files, exports and shared scratch space."""
