"""Column-level functions: code resolution, null handling, change tests, calendar attributes."""
