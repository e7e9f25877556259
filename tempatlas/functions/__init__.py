"""Column expressions: line parsing, rounding, dates and great-circle geometry."""
