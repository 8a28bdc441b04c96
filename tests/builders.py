"""Builders for small test source tables. All trials, sponsors and conditions are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trialstar.schemas import RAW_COLUMNS, TABLE_SCHEMAS
from trialstar.sources.tables import table_path

FEED_START = datetime(2025, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def feed_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``FEED_START``."""
    return FEED_START + timedelta(hours=hours)


def make_trial(nct_id: str | None = "T1", **overrides: object) -> dict:
    """Build a raw trial record from valid defaults and any ``overrides``."""
    defaults = {
        "nct_id": nct_id,
        "overall_status": "COMPLETED",
        "start_date": "2015-01-01",
        "completion_date": "2016-01-01",
        "study_first_posted_date": date(2015, 1, 1),
        "phases": "PHASE2",
        "enrollment_count": 100,
        "lead_sponsor_name": "Acme",
        "lead_sponsor_class": "INDUSTRY",
        "conditions": "Fever",
        "locations_count": 1,
        "countries": '["Northland"]',
        "intervention_types": '["DRUG"]',
        "disposition_events": "[]",
    }
    return dict.fromkeys(RAW_COLUMNS) | defaults | overrides


def make_update(
    update_id: int, nct_id: str | None, hour: float, late: float = 0, **overrides
) -> dict:
    """Build an update record that was extracted at ``hour`` and landed ``late`` hours later."""
    metadata = {
        "update_id": update_id,
        "extracted_at": feed_timestamp(hour),
        "landed_at": feed_timestamp(hour + late),
    }
    return metadata | make_trial(nct_id, **overrides)


def make_events_json(*events: tuple[str, str]) -> str:
    """Serialize (date, description) pairs as a JSON array of disposition events."""
    return json.dumps(
        [{"disposition_date": d, "disposition_description": text} for d, text in events]
    )


def make_study(
    nct_id: str | None, status: str = "COMPLETED", start: str = "2015-01", **modules
) -> dict:
    """Build a nested, in-scope study record with ``modules`` added or overridden."""
    protocol = {
        "identificationModule": {"nctId": nct_id},
        "statusModule": {"overallStatus": status, "startDateStruct": {"date": start}},
        "designModule": {"phases": ["PHASE2"]},
        "sponsorCollaboratorsModule": {
            "leadSponsor": {"name": "Acme", "class": "INDUSTRY"}
        },
    }
    return {"protocolSection": protocol | modules}


def page(
    fetch_id: int,
    body: dict | str | None,
    run_id: int = 1,
    token: str | None = None,
    hour: float | None = None,
) -> dict:
    """Build an ``api_pages`` row. If ``hour`` is omitted, timestamps follow ``fetch_id`` order."""
    return {
        "fetch_id": fetch_id,
        "run_id": run_id,
        "page_token": token,
        "fetched_at": feed_timestamp(fetch_id if hour is None else hour),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def frame(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a source table name."""
    ddl = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def write_source_file(
    data_dir: Path | str, name: str, rows: Iterable[dict | Sequence], days_old: int = 0
) -> str:
    """Append ``rows`` to the source table ``name`` as a Parquet file and return the table path."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[name], rows), file)
    mtime = (datetime.now() - timedelta(days=days_old)).timestamp()
    os.utime(file, (mtime, mtime))
    return str(table_dir)


def _to_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))
