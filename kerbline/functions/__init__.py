"""Column expressions for parsing, exact rounding, wall-clock time and shared business rules."""
