"""Test physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from trialstar.queries import discover_queries


def explain_query(spark, data_dir, name):
    df = discover_queries()[name](spark, data_dir)
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("kpi_global_rates", {"overall_status"}),
        ("kpi_yearly_trend", {"overall_status", "start_date"}),
        ("rates_by_phase", {"nct_id", "overall_status", "phases"}),
        ("top_conditions", {"nct_id", "overall_status", "conditions"}),
        (
            "condition_country_crossfilter",
            {"nct_id", "overall_status", "conditions", "countries"},
        ),
    ],
)
def test_rate_queries_prune_columns_and_push_down_filters(
    spark, sample_dir, name, columns
):
    plan = explain_query(spark, sample_dir, name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*overall_status.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert re.search(r"PushedFilters: .*IsNotNull\(overall_status\)", plan)


@pytest.mark.parametrize(
    "name", ["stg_trials", "scope_filter", "fct_trials", "brg_trial_condition"]
)
def test_records_are_not_shuffled_when_dimensions_are_small(spark, sample_dir, name):
    assert "hashpartitioning" not in explain_query(spark, sample_dir, name)


@pytest.mark.parametrize("name", ["extract_count_audit", "sites_by_country"])
def test_page_bodies_are_parsed_once(spark, sample_dir, name):
    assert explain_query(spark, sample_dir, name).count("from_json(") == 1
