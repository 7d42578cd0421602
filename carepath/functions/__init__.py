"""Column expressions and reusable distributed helpers."""
