"""Readers and writers for input tables, service responses, CSV files and stored tables."""
