"""Readers and writers for source feeds, the raw lake, stored tables and databases."""
