"""Column expressions: reading numbers out of unit-suffixed text."""
