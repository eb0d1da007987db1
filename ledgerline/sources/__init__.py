"""Readers of the input tables and of the raw files they are kept in."""
