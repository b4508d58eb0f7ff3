"""Column expressions: calendar, measures and statistics."""
