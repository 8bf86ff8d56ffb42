"""I/O for tables, delivered CSV files, prepared datasets and job state."""
