"""End-to-end refresh: ingest landed API pages, then build, test and export the marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from trialstar.jobs import warehouse
from trialstar.jobs.ingest import RAW_TABLE
from trialstar.operators.checkpoints import staging
from trialstar.operators.reshape import union_all
from trialstar.plans.audits.scope import in_scope
from trialstar.plans.outcomes.headline import global_rates
from trialstar.plans.star.bridges import BRIDGES
from trialstar.plans.star.models import FACT
from trialstar.schemas import RAW_COLUMNS
from trialstar.session import run_concurrently
from trialstar.settings import DEFAULTS, Settings
from trialstar.sources import pages
from trialstar.sources.catalog import Schema
from trialstar.sources.tables import write_table


def refresh(
    landing: str,
    condition_map: DataFrame,
    target_schema: Schema,
    export_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the latest version of each in-scope trial, then build, test and export the warehouse.

    The scope filter runs after deduplication, so a trial that has moved out of scope is not loaded
    from a stale version. Test failures do not block the export. Also writes the raw table to
    ``target_schema``, and ``unreadable_pages`` and ``test_results`` to that schema's location.

    Returns:
        A single summary row with the counts for each stage and the headline rates.
    """
    spark = target_schema.spark
    landed_pages = pages.read_landing(spark, landing)
    with staging(pages.flatten_pages(landed_pages, keep_empty_pages=True)) as flattened:
        latest_trials = (
            pages.newest_versions(flattened)
            .where(in_scope(settings))
            .select(*RAW_COLUMNS)
        )
        raw, n_studies, _ = run_concurrently(
            spark,
            lambda: target_schema.replace_table(RAW_TABLE, latest_trials),
            flattened.where(pages.is_study()).count,
            lambda: write_table(
                pages.unreadable_pages(flattened),
                target_schema.location,
                "unreadable_pages",
            ),
        )
    models = warehouse.build(
        target_schema.qualified(RAW_TABLE), condition_map, target_schema, settings
    )
    test_results, _ = run_concurrently(
        spark,
        lambda: warehouse.check(models, target_schema.location),
        lambda: warehouse.export(models, export_dir),
    )

    tables_to_count = {
        "trials_loaded": raw,
        "n_sponsors": models["dim_sponsor"],
        "n_conditions": models["dim_condition"],
        "n_countries": models["dim_country"],
        "bridge_rows": union_all(
            models[bridge.name].select("nct_id") for bridge in BRIDGES
        ),
    }
    return global_rates(models[FACT]).select(
        lit(n_studies).cast("bigint").alias("studies_read"),
        *(
            df.agg(count("*")).scalar().alias(name)
            for name, df in tables_to_count.items()
        ),
        lit(test_results.n_failed).cast("bigint").alias("failed_tests"),
        "c_pct",
        "a_pct",
    )
