"""The fourteen warehouse models and their dependency order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from trialstar.operators.checkpoints import Measured
from trialstar.plans.star import bridges, dimensions
from trialstar.plans.star.fact import trial_fact
from trialstar.session import run_concurrently
from trialstar.settings import DEFAULTS, Settings

Models = dict[str, DataFrame]

STAGING = "stg_trials"
INTERMEDIATE = "int_condition_normalized"
FACT = "fct_trials"

# Primary key column of each dimension table.
DIMENSION_KEYS = {
    "dim_date": "date_id",
    "dim_status": "status_id",
    "dim_phase": "phase_id",
    "dim_sponsor": "sponsor_id",
    "dim_condition": "condition_id",
    "dim_country": "country_id",
    "dim_intervention_type": "intervention_type_id",
}

# Models queried by reports.
MARTS = (FACT, *DIMENSION_KEYS, *(bridge.name for bridge in bridges.BRIDGES))


def build_models(
    staged: DataFrame,
    condition_map: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
    settings: Settings = DEFAULTS,
) -> Models:
    """Build every model from the staged records. Independent models are built concurrently.

    Args:
        materialize: Callback that saves a model under its name and returns the saved DataFrame for
            downstream models to read. If omitted, the fact and bridge tables are evaluated lazily.
    """
    spark = staged.sparkSession
    models: Models = {STAGING: staged}

    def add_model(name: str, df: DataFrame) -> DataFrame:
        models[name] = materialize(name, df) if materialize else df
        return models[name]

    def add_dimension(name: str, dimension: Measured) -> Measured:
        add_model(name, dimension.frame)
        return dimension

    def add_fact() -> None:
        statuses, sponsors = run_concurrently(
            spark,
            lambda: add_dimension("dim_status", dimensions.status_dimension(staged)),
            lambda: add_dimension("dim_sponsor", dimensions.sponsor_dimension(staged)),
        )
        add_model(FACT, trial_fact(staged, statuses, sponsors, settings))

    def add_bridge(
        bridge: bridges.Bridge, build_dim: Callable[[DataFrame], Measured]
    ) -> None:
        add_model(
            bridge.name,
            bridge.build(staged, add_dimension(bridge.dimension, build_dim(staged))),
        )

    def build_condition_dimension(trials: DataFrame) -> Measured:
        normalized = add_model(
            INTERMEDIATE, dimensions.normalized_conditions(trials, condition_map)
        )
        return dimensions.condition_dimension(normalized)

    run_concurrently(
        spark,
        add_fact,
        partial(add_bridge, bridges.CONDITION_BRIDGE, build_condition_dimension),
        partial(add_bridge, bridges.PHASE_BRIDGE, dimensions.phase_dimension),
        partial(add_bridge, bridges.COUNTRY_BRIDGE, dimensions.country_dimension),
        partial(
            add_bridge, bridges.INTERVENTION_BRIDGE, dimensions.intervention_dimension
        ),
        partial(add_model, "dim_date", dimensions.date_dimension(spark, settings)),
    )
    return {name: models[name] for name in (STAGING, INTERMEDIATE, *MARTS)}
