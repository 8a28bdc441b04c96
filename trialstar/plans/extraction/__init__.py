"""Extraction run health metrics, and nested record details that are lost in the flattened table."""
