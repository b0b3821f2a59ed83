"""Column expressions: geometry, JSON contract checks and time parsing."""
