"""Condition name normalization: applying the curated mapping and helping curators extend it."""
