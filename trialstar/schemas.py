"""Explicit schemas for the source tables.

Schema inference is avoided because it needs an extra pass over the data and parses the
mixed-precision date strings as timestamps.
"""

from collections.abc import Mapping

# The columns of a raw trial record, in table order.
RAW_TYPES = {
    "nct_id": "string",
    "org_study_id": "string",
    "brief_title": "string",
    "official_title": "string",
    "overall_status": "string",
    "start_date": "string",
    "start_date_type": "string",
    "primary_completion_date": "string",
    "primary_completion_date_type": "string",
    "completion_date": "string",
    "completion_date_type": "string",
    "study_first_posted_date": "date",
    "study_type": "string",
    "phases": "string",
    "primary_purpose": "string",
    "enrollment_count": "bigint",
    "enrollment_type": "string",
    "lead_sponsor_name": "string",
    "lead_sponsor_class": "string",
    "conditions": "string",
    "keywords": "string",
    "brief_summary": "string",
    "is_fda_regulated_drug": "boolean",
    "is_fda_regulated_device": "boolean",
    "locations_count": "bigint",
    "countries": "string",
    "intervention_types": "string",
    "disposition_events": "string",
}
RAW_COLUMNS = tuple(RAW_TYPES)

# Raw columns that hold date strings with day or month precision.
DATE_TEXT_COLUMNS = ("start_date", "primary_completion_date", "completion_date")
STAGED_TYPES = RAW_TYPES | dict.fromkeys(DATE_TEXT_COLUMNS, "date")

# Metadata columns that precede the raw columns in an update.
DELIVERY_TYPES = {
    "update_id": "bigint",
    "extracted_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


TABLE_SCHEMAS = {
    "raw_trials": to_ddl(RAW_TYPES),
    "trial_updates": to_ddl(DELIVERY_TYPES | RAW_TYPES),
    "api_pages": (
        "fetch_id bigint, run_id bigint, page_token string, fetched_at timestamp_ntz, body string"
    ),
    "extract_checkpoints": (
        "checkpoint_id bigint, run_id bigint, saved_at timestamp_ntz, next_page_token string, "
        "page bigint, total_processed bigint"
    ),
    "csv_lines": "line_id bigint, file_id bigint, line_text string",
    "condition_map": "condition_name_raw string, condition_name_normalized string",
}
