"""Readers and writers for datasets, raw exports and tables that are updated in place."""
