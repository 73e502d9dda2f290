"""Column expressions: text cleaning, geometry, JSON parsing and string similarity."""
