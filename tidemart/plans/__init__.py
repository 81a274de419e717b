"""Whole jobs over a folder of input tables: each takes a session and the folder."""
