"""Transformation logic, as DataFrame-to-DataFrame functions. Nothing here publishes a table.

In each subpackage, ``queries`` runs the plans on a directory of source tables, and ``sql`` holds
the DuckDB reference queries that the tests compare them against.
"""
