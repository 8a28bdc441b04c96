"""Test the outputs and idempotency of the warehouse jobs."""

from datetime import date

import pytest

from tests.builders import frame, write_source_file, page, make_study, make_trial
from tests.compare import assert_same_rows
from trialstar import DateRange, Settings
from trialstar.jobs import reports
from trialstar.jobs.refresh import refresh
from trialstar.plans.outcomes.dashboard import dashboard
from trialstar.plans.star.models import FACT, build_models
from trialstar.plans.star.staging import stage_trials
from trialstar.sources.catalog import Schema, parquet_table_identifier
from trialstar.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def target(spark):
    return Schema.scratch(spark, "marts")


@pytest.fixture(scope="module")
def raw_table(awkward_dir):
    return parquet_table_identifier(table_path(awkward_dir, "raw_trials"))


@pytest.fixture(scope="module")
def three_trials(spark):
    raw_df = frame(
        spark,
        "raw_trials",
        [
            make_trial("T1", phases="PHASE1|PHASE2|PHASE2"),
            make_trial("T2", overall_status="TERMINATED", lead_sponsor_class="NIH"),
            make_trial("T3", phases="PHASE3", completion_date="2019-01"),
        ],
    )
    return raw_df, build_models(stage_trials(raw_df), frame(spark, "condition_map", []))


def test_reconciliation_flags_metrics_affected_by_missing_fact_row(
    three_trials, tmp_path
):
    raw_df, models = three_trials
    assert (
        reports.tie_out_export(raw_df, models, str(tmp_path))
        .where("NOT is_match")
        .isEmpty()
    )
    incomplete_models = models | {FACT: models[FACT].where("nct_id != 'T2'")}
    assert_same_rows(
        reports.tie_out_export(raw_df, incomplete_models, str(tmp_path))
        .where("NOT is_match")
        .drop("is_match"),
        [("total_trials", "all", 3.0, 2.0), ("status_count", "TERMINATED", 1.0, 0.0)],
    )


def test_slicers_filter_every_visual_without_double_counting(three_trials):
    slicers = {"phase": ["Phase I", "Phase II"], "sponsor": ["Industry"]}
    dashboard_df = dashboard(three_trials[1], slicers, date_role="date_id_completion")
    assert_same_rows(
        dashboard_df.where("visual IN ('headline', 'phase', 'year')").select(
            "label", "total_trials"
        ),
        [("(all)", 1), ("Phase I", 1), ("Phase II", 1), ("2016", 1)],
    )
    with pytest.raises(ValueError, match="colour"):
        dashboard(three_trials[1], {"colour": ["red"]})


def test_refresh_loads_latest_versions_in_window_and_is_idempotent(spark, tmp_path):
    older_studies = [
        make_study("T1", "RECRUITING", "2005-01"),
        make_study("T2", start="2005-01"),
        make_study(None),
    ]
    newer_studies = [
        make_study("T1", "COMPLETED", "2005-01"),
        make_study("T2", start="2015-01"),
    ]
    pages = [
        page(1, {"studies": older_studies}),
        page(2, {"studies": newer_studies}),
        page(3, "<html>"),
    ]
    landing_path = write_source_file(tmp_path, "api_pages", pages)
    schema = Schema.scratch(spark, "marts")
    decade = DateRange(date(2000, 1, 1), date(2009, 12, 31))
    mapping_df = frame(spark, "condition_map", [])
    export_dir = str(tmp_path / "export")
    for _ in range(2):
        summary_df = refresh(
            landing_path, mapping_df, schema, export_dir, Settings(decade, decade)
        )
        assert_same_rows(summary_df, [(5, 1, 1, 0, 0, 1, 0, 100.0, 0.0)])
        fact_df = spark.read.parquet(f"{export_dir}/{FACT}")
        assert_same_rows(
            fact_df.select("nct_id", "date_id_start"), [("T1", date(2005, 1, 1))]
        )
    assert spark.read.parquet(f"{schema.location}/test_results").count() == 45
    assert (
        spark.read.parquet(f"{schema.location}/unreadable_pages").first().fetch_id == 3
    )
