"""Readers and writers for input tables, CSV exchange formats and stored tables."""
