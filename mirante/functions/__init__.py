"""Column expressions for text, numbers, months and code lookups."""
