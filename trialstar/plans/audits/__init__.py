"""Data quality audits of raw records: scope, duplicates, validation, dates, lists and columns."""
