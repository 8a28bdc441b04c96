"""Completeness audits and resume points for extraction runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from trialstar.functions.aggregates import sums
from trialstar.functions.text import null_if_empty
from trialstar.operators.chains import number_chain_nodes
from trialstar.operators.checkpoints import checkpoint, measure
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key
from trialstar.sources.pages import explode_studies, is_study, parse_pages


def count_audit(pages: DataFrame) -> DataFrame:
    """Reconcile the study count reported by the API with the studies each run saved.

    A run matches only if it saved each expected study exactly once: replayed pages can mask
    missing pages in the row count, but not in the distinct count.
    """
    studies = explode_studies(
        parse_pages(pages, ["identificationModule"]), keep_empty_pages=True
    )
    return count_studies(
        studies.withColumn("nct_id", null_if_empty("study.identificationModule.nctId"))
    )


def count_studies(studies: DataFrame) -> DataFrame:
    """Compute :func:`count_audit` from already flattened pages, with empty pages retained."""
    is_first_in_page = zeroifnull("place") == 0
    reported_total = struct("fetched_at", "fetch_id", "total_count")
    per_trial = studies.groupBy("run_id", "nct_id").agg(
        count_if(is_first_in_page).alias("fetches"),
        count_if(~col("is_readable")).alias("unreadable"),
        F.min(when(col("total_count").isNotNull(), reported_total)).alias(
            "announcement"
        ),
        count_if(is_study()).alias("rows_saved"),
        bool_or(col("is_readable") & col("next_token").isNull()).alias("reached_end"),
    )
    runs = per_trial.groupBy("run_id").agg(
        *sums("fetches", "unreadable"),
        F.min("announcement")["total_count"].alias("expected_count"),
        *sums("rows_saved"),
        F.sum(nvl2("nct_id", lit(0), "rows_saved")).alias("missing_ids"),
        count("nct_id").alias("distinct_trials"),
        bool_or("reached_end").alias("reached_end"),
    )
    expected = col("expected_count")
    return runs.withColumn(
        "is_match",
        expected.eqNullSafe(col("rows_saved"))
        & expected.eqNullSafe(col("distinct_trials")),
    )


def resume_points(pages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each run's resume point and the number of fetches a restart would repeat."""
    latest_first = [desc("saved_at"), desc("checkpoint_id")]
    latest_checkpoints = measure(first_per_key(checkpoints, ["run_id"], latest_first))
    is_unsaved = coalesce(col("fetched_at") > col("saved_at"), lit(True))
    unsaved_counts = (
        lookup(pages.select("run_id", "fetched_at"), latest_checkpoints, "run_id")
        .groupBy("run_id")
        .agg(count_if(is_unsaved).alias("unsaved"))
    )
    token = col("next_page_token")
    state = (
        when(token.isNull(), "start_over")
        .when(token == "", "finished")
        .otherwise("resume")
    )
    return unsaved_counts.join(latest_checkpoints.frame, "run_id", "full").select(
        "run_id",
        state.alias("run_state"),
        null_if_empty(token).alias("resume_token"),
        zeroifnull("page").alias("pages_done"),
        zeroifnull("total_processed").alias("studies_done"),
        zeroifnull("unsaved").alias("unsaved_fetches"),
    )


def page_chains(pages: DataFrame) -> DataFrame:
    """Number each run's pages by following pagination tokens and identify unreachable pages.

    Pages are deduplicated to their latest readable fetch. ``page_no`` is null if a page is
    unreachable from the first page, and ``next_missing`` marks where a token chain breaks.
    """
    latest_fetch = F.max(struct("fetched_at", "fetch_id", "next_token"))
    distinct_pages = measure(
        parse_pages(pages, modules=())
        .where("is_readable")
        .groupBy("run_id", coalesce("page_token", lit("")).alias("token"))
        .agg(
            latest_fetch["fetch_id"].alias("node"),
            latest_fetch["next_token"].alias("next_token"),
            count("*").alias("times_fetched"),
        )
    )
    next_pages = distinct_pages.select(
        "run_id", col("token").alias("next_token"), col("node").alias("target")
    )
    linked_pages = checkpoint(
        lookup(distinct_pages.frame, next_pages, ["run_id", "next_token"])
    )
    page_numbers = number_chain_nodes(
        linked_pages.withColumn("is_start", col("token") == "")
    )
    return linked_pages.join(page_numbers, "node", "left").select(
        col("node").alias("fetch_id"),
        "run_id",
        col("place").alias("page_no"),
        "times_fetched",
        (col("next_token").isNotNull() & col("target").isNull()).alias("next_missing"),
    )
