"""Column expressions and the small array helpers that run inside tasks."""
