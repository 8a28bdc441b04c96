"""Change detection and status history for re-extracted records."""
