"""Column expressions for geometry, dates and times, labels, statistics and seeded random values."""
