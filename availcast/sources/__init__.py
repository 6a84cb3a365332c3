"""I/O for input tables, CSV files, persisted tables and SQL scripts."""
