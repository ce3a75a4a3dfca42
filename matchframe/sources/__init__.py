"""I/O for input tables, CSV files, stored tables and scratch storage."""
