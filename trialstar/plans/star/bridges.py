"""Bridge tables for the many-to-many relationships between trials and dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trialstar.functions.lists import (
    CONDITIONS,
    COUNTRIES,
    INTERVENTION_TYPES,
    PHASES,
    ListColumn,
)
from trialstar.operators.checkpoints import Measured
from trialstar.operators.lookup import lookup
from trialstar.operators.reshape import explode_entries


@dataclass(frozen=True)
class Bridge:
    """Definition of a bridge table that links a list column to its dimension.

    Attributes:
        name: The bridge table name.
        dimension: The dimension table name.
        listed: The list column to explode.
        key: The surrogate key column shared by both tables.
        label: The bridge table's label column.
        entry: The dimension column that list entries are joined on. Defaults to ``label``.
        shown: The dimension column copied to the bridge table as its label. Defaults to ``label``.
    """

    name: str
    dimension: str
    listed: ListColumn
    key: str
    label: str
    entry: str | None = None
    shown: str | None = None

    def build(
        self, trials: DataFrame, dimension: Measured, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Build one row per list entry of each record, keeping duplicates and ``extra_cols``.

        An entry with no match in ``dimension`` gets a null key, which the data tests report.
        """
        members = dimension.select(
            col(self.entry or self.label).alias("entry"),
            self.key,
            col(self.shown or self.label).alias(self.label),
        )
        trial_lists = trials.select("nct_id", self.listed.name, *extra_cols)
        joined = lookup(
            explode_entries(trial_lists, self.listed, "entry"), members, "entry"
        )
        return joined.select("nct_id", self.key, self.label, *extra_cols)


PHASE_BRIDGE = Bridge("brg_trial_phase", "dim_phase", PHASES, "phase_id", "phase_code")
CONDITION_BRIDGE = Bridge(
    "brg_trial_condition",
    "dim_condition",
    CONDITIONS,
    "condition_id",
    "condition_name",
    entry="condition_name_raw",
    shown="condition_name_normalized",
)
COUNTRY_BRIDGE = Bridge(
    "brg_trial_country", "dim_country", COUNTRIES, "country_id", "country_name"
)
INTERVENTION_BRIDGE = Bridge(
    "brg_trial_intervention",
    "dim_intervention_type",
    INTERVENTION_TYPES,
    "intervention_type_id",
    "intervention_name",
)
BRIDGES = (PHASE_BRIDGE, CONDITION_BRIDGE, COUNTRY_BRIDGE, INTERVENTION_BRIDGE)
