"""Column helpers and join helpers."""
