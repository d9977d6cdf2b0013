"""I/O for feed files, Parquet tables, the warehouse layout and SQL warehouses."""
