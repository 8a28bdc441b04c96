"""The warehouse's 45 data tests, generated from the star schema definition."""

from collections.abc import Iterator

from trialstar.operators.checks import Check, Field
from trialstar.plans.star.bridges import BRIDGES
from trialstar.plans.star.fact import DATE_ROLES
from trialstar.plans.star.models import DIMENSION_KEYS, FACT, STAGING


def _primary_key(field: Field) -> Iterator[Check]:
    yield Check("not_null", field)
    yield Check("unique", field)


def _foreign_key(field: Field, parent: Field, required: bool = True) -> Iterator[Check]:
    if required:
        yield Check("not_null", field)
    yield Check("relationships", field, parent)


def _all_checks() -> Iterator[Check]:
    fact_key = Field(FACT, "nct_id")
    dim_keys = {table: Field(table, key) for table, key in DIMENSION_KEYS.items()}

    for key in (Field(STAGING, "nct_id"), fact_key, *dim_keys.values()):
        yield from _primary_key(key)
    yield from _foreign_key(Field(FACT, "status_id"), dim_keys["dim_status"])
    yield from _foreign_key(Field(FACT, "sponsor_id"), dim_keys["dim_sponsor"])
    for date_key in DATE_ROLES:
        # Only the start date is required: every trial in scope has started, but other dates may be null.
        yield from _foreign_key(
            Field(FACT, date_key), dim_keys["dim_date"], date_key == "date_id_start"
        )
    for bridge in BRIDGES:
        yield from _foreign_key(Field(bridge.name, "nct_id"), fact_key)
        yield from _foreign_key(
            Field(bridge.name, bridge.key), dim_keys[bridge.dimension]
        )
    for measure_col in ("duration_days", "enrollment_count"):
        yield Check("not_negative", Field(FACT, measure_col))


WAREHOUSE_CHECKS = tuple(_all_checks())
