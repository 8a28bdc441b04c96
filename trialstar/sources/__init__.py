"""Readers and writers for source tables, landed pages, CSV, the catalog and versioned tables."""
