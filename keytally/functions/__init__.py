"""Column expressions that take and return columns without reading or shuffling data."""
