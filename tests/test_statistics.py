"""Test approximations and resampling against exact results, and models on held-out trials."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import frame, make_trial
from tests.compare import assert_same_rows, fetch_sql_rows
from trialstar.jobs import learning
from trialstar.plans.statistics import bootstrap, forecasts, odds, queries, shrinkage
from trialstar.queries import render_duckdb_sql
from trialstar.sources.tables import read_table
from trialstar.vocabulary import ABANDONED

TRIALS_SQL = f"({render_duckdb_sql('parsed_trials')})"
CLASSIFIED_TRIALS_SQL = (
    f"{TRIALS_SQL} WHERE overall_status IS NOT NULL AND lead_sponsor_class <> ''"
)
IS_NEWER_SQL = "study_first_posted_date >= '2020-01-01'"
ACTUAL_DAYS_SQL = "if(is_completed AND any_end > any_start, any_end - any_start, NULL)"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT country, count(*), count(DISTINCT nct_id), count(DISTINCT lead_sponsor_name),
            list_unique(flatten(list(condition_entries)))
        FROM (SELECT *, unnest(list_values['countries']) AS country FROM {TRIALS_SQL}) GROUP BY 1""",
    )
    actual = queries.approx_distinct_by_country(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in exact])
    for approx_row, exact_row in zip(sorted(actual), sorted(exact)):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT lead_sponsor_class, metric, list(value ORDER BY value) FROM (
            SELECT lead_sponsor_class, unnest(['enrollment', 'duration_days']) AS metric,
                unnest([enrollment_count, if(is_completed, end_day - start_day, NULL)]) AS value
            FROM {CLASSIFIED_TRIALS_SQL}) WHERE value IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (sponsor_class, metric): values for sponsor_class, metric, values in exact
    }
    actual = queries.approx_size_duration_quantiles(spark, data_dir).collect()
    expected = [
        (*key, pct, len(groups[key])) for key in groups for pct in (25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for *key, pct, n, estimate in actual:
        ranks = [
            rank
            for rank, value in enumerate(groups[tuple(key)], 1)
            if value == estimate
        ]
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 0.005 * n + 1


def test_bootstrap_std_errors_match_analytic_values(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT lead_sponsor_class, count(enrollment_count) AS n, mean(enrollment_count),
            stddev_pop(enrollment_count) / sqrt(n) FROM {CLASSIFIED_TRIALS_SQL} GROUP BY 1 HAVING n >= 30""",
    )
    actual = queries.bootstrap_enrollment_intervals(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in exact])
    for row, (_, _, mean, std_error) in zip(sorted(actual), sorted(exact)):
        assert row.std_error == pytest.approx(std_error, rel=0.12)
        assert 0.5 <= (mean - row.ci_low) / std_error <= 4.5
        assert 0.5 <= (row.ci_high - mean) / std_error <= 4.5


def test_bootstrap_handles_edge_cases_and_is_partition_independent(
    spark, spark_at_scale
):
    enrollments = {
        "SAME": [7] * 30,
        "OUTLIER": [1] * 40 + [10**6],
        "FEW": list(range(29)),
    }
    records = [
        make_trial(lead_sponsor_class=c, enrollment_count=n)
        for c in enrollments
        for n in enrollments[c]
    ]
    raw_df = frame(spark, "raw_trials", records)
    outlier_row, constant_row = sorted(bootstrap.enrollment_intervals(raw_df).collect())
    assert tuple(constant_row) == ("SAME", 30, 7.0, 0.0, 7.0, 7.0)
    assert outlier_row.ci_low == 1.0
    assert outlier_row.std_error == pytest.approx(
        np.std(enrollments["OUTLIER"]) / math.sqrt(41), rel=0.12
    )
    repartitioned_df = frame(spark_at_scale, "raw_trials", records[::-1]).repartition(5)
    assert sorted(bootstrap.enrollment_intervals(repartitioned_df).collect()) == [
        outlier_row,
        constant_row,
    ]


def test_odds_ratios_match_dense_solver(spark, data_dir):
    targets = dict(fetch_sql_rows(data_dir, render_duckdb_sql("chosen_targets")))
    records = fetch_sql_rows(
        data_dir,
        f"""SELECT is_abandoned, condition_entries, [nullif(lead_sponsor_class, '')], [band],
            phase_entries, intervention_entries, country_entries
        FROM {TRIALS_SQL} WHERE is_completed OR is_abandoned""",
    )
    factors = ("sponsor", "band", "phase", "intervention", "country")
    trial_terms = [
        {"intercept", *(f"condition={targets.get(name, name)}" for name in conditions)}
        | {
            f"{f}={v}"
            for f, values in zip(factors, factor_values)
            for v in values
            if v is not None
        }
        for _, conditions, *factor_values in records
    ]
    counts = Counter(term for terms in trial_terms for term in terms)
    features = [term for term, count in counts.items() if 100 * count >= len(records)]
    x = np.array(
        [[term in terms for term in features] for terms in trial_terms], dtype=float
    )
    y = np.array([record[0] for record in records])
    ridge = np.diag([float(term != "intercept") for term in features])
    weights = np.zeros(len(features))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights
        )
    expected = [
        (term, counts[term], math.exp(weight))
        for term, weight in zip(features, weights)
    ]
    assert_same_rows(queries.abandonment_odds_ratios(spark, data_dir), expected)


def test_odds_ratios_require_both_outcomes_but_allow_intercept_only(spark):
    empty_mapping_df = frame(spark, "condition_map", [])
    assert (
        odds.odds_ratios(
            frame(spark, "raw_trials", [make_trial()]), empty_mapping_df
        ).collect()
        == []
    )
    status_only_rows = [
        {"overall_status": status} for status in ["COMPLETED"] * 4 + ["WITHDRAWN"]
    ]
    ratios_df = odds.odds_ratios(
        frame(spark, "raw_trials", status_only_rows), empty_mapping_df
    )
    assert_same_rows(ratios_df, [("intercept", 5, 0.25)])


@pytest.mark.parametrize(
    ("abandoned_of_concluded", "strength"),
    [([(0, 1), (1, 1), (0, 1)], 1), ([(0, 9), (9, 9)], 1), ([(3, 9)] * 3, 1024)],
    ids=["no evidence", "sponsors differ", "sponsors agree"],
)
def test_prior_strength_reflects_sponsor_rate_similarity(
    spark, abandoned_of_concluded, strength
):
    records = [
        make_trial(lead_sponsor_name=f"S{s}", overall_status=status)
        for s, (abandoned, concluded) in enumerate(abandoned_of_concluded)
        for status in ["WITHDRAWN"] * abandoned
        + ["COMPLETED"] * (concluded - abandoned)
    ]
    rates = shrinkage.shrunken_rates(frame(spark, "raw_trials", records)).collect()
    assert {row.prior_strength for row in rates} == {strength}


def test_risk_model_meets_auc_threshold_on_holdout(spark, sample_dir, tmp_path):
    scored_df = learning.score_risks(
        read_table(spark, sample_dir, "raw_trials"), str(tmp_path)
    )
    holdout_rows = fetch_sql_rows(
        sample_dir,
        f"SELECT nct_id, overall_status FROM raw_trials WHERE {IS_NEWER_SQL}",
    )
    assert_same_rows(scored_df.drop("risk"), holdout_rows)

    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    pairwise_diffs = np.subtract.outer(
        scored_pdf.risk[scored_pdf.overall_status.isin(ABANDONED)].to_numpy(),
        scored_pdf.risk[scored_pdf.overall_status == "COMPLETED"].to_numpy(),
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc > 0.6
    metrics = spark.read.parquet(f"{tmp_path}/risk_quality").first()
    assert tuple(metrics) == pytest.approx((sum(pairwise_diffs.shape), auc), abs=1e-3)


def test_duration_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    raw_df = read_table(spark, sample_dir, "raw_trials")
    forecast_df = learning.forecast_durations(raw_df, str(tmp_path))
    holdout_rows = fetch_sql_rows(
        sample_dir,
        f"SELECT nct_id, {ACTUAL_DAYS_SQL} FROM {TRIALS_SQL} WHERE {IS_NEWER_SQL}",
    )
    assert_same_rows(forecast_df.drop("predicted_days"), holdout_rows)

    train_sql = f"{TRIALS_SQL} WHERE NOT {IS_NEWER_SQL}"
    [(median,)] = fetch_sql_rows(
        sample_dir, f"SELECT median({ACTUAL_DAYS_SQL}) FROM {train_sql}"
    )
    labeled_pdf = forecast_df.where("actual_days IS NOT NULL").toPandas()
    model_error = np.abs(
        np.log(labeled_pdf.predicted_days / labeled_pdf.actual_days)
    ).mean()
    baseline_error = np.abs(np.log(median / labeled_pdf.actual_days)).mean()
    assert model_error < 0.8 * baseline_error
    metrics = spark.read.parquet(f"{tmp_path}/duration_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(labeled_pdf), model_error, baseline_error), abs=1e-3
    )


def test_models_recover_synthetic_effect_on_holdout(spark):
    def make_record(i, year):
        is_late_phase = i % 2 == 1
        return make_trial(
            None,
            phases="PHASE3\xa0|" if is_late_phase else "PHASE1",
            overall_status=(
                "TERMINATED" if i % 20 < (12 if is_late_phase else 2) else "COMPLETED"
            ),
            completion_date="2019-01" if is_late_phase else "2016-01",
            conditions=f"Pox {year} {i}",
            study_first_posted_date=date(year, 1, 1),
        )

    train_rows = [make_record(i, 2015) for i in range(4000)]
    raw_df = frame(
        spark, "raw_trials", [*train_rows, make_record(18, 2021), make_record(19, 2021)]
    )
    risks = sorted(row.risk for row in forecasts.abandonment_risk(raw_df).collect())
    assert risks == pytest.approx([0.1, 0.6], abs=0.02)
    for row in forecasts.trial_duration(raw_df).collect():
        assert row.predicted_days == pytest.approx(row.actual_days, rel=0.05)


@pytest.mark.parametrize(
    "predict", [forecasts.abandonment_risk, forecasts.trial_duration]
)
def test_models_have_no_target_leakage(spark, awkward_dir, predict):
    holdout_fields = {"study_first_posted_date": date(2022, 1, 1)}
    leaky_fields = {
        "overall_status": "WITHDRAWN",
        "completion_date": "2015-01-02",
        "completion_date_type": "ACTUAL",
        "disposition_events": '[{"disposition_type_code": "STOP"}]',
    }
    if predict is forecasts.abandonment_risk:
        leaky_fields["enrollment_count"] = 0
    test_rows = [
        make_trial("P1", **holdout_fields),
        make_trial("P2", **holdout_fields, **leaky_fields),
        {"nct_id": "P3", **holdout_fields},
    ]
    raw_df = read_table(spark, awkward_dir, "raw_trials").union(
        frame(spark, "raw_trials", test_rows)
    )
    baseline_row, leaky_row, null_row = sorted(
        predict(raw_df).where(col("nct_id").startswith("P")).collect()
    )
    assert baseline_row[-1] == leaky_row[-1] != null_row[-1]
    assert 0 < null_row[-1] < math.inf


@pytest.mark.parametrize("older", [[], [make_trial()]], ids=["nothing", "one outcome"])
def test_models_predict_with_insufficient_training_data(spark, older):
    holdout_row = make_trial("NEW", study_first_posted_date=date(2020, 1, 1))
    raw_df = frame(spark, "raw_trials", [*older, holdout_row])
    assert 0 <= forecasts.abandonment_risk(raw_df).first().risk <= 1
    assert 0 < forecasts.trial_duration(raw_df).first().predicted_days < math.inf


def test_large_vocabulary_is_not_truncated(spark):
    common_keywords = "|".join(f"k{i}" for i in range(4200))
    train_rows = [make_trial(keywords=common_keywords)] * 30 + [
        make_trial(keywords=f"{common_keywords}|zz", completion_date="2023-01")
    ] * 30
    holdout_rows = [
        make_trial(k[-2:], keywords=k, study_first_posted_date=date(2021, 1, 1))
        for k in (common_keywords, f"{common_keywords}|zz")
    ]
    forecast_df = forecasts.trial_duration(
        frame(spark, "raw_trials", train_rows + holdout_rows)
    )
    predicted_days = dict(forecast_df.select("nct_id", "predicted_days").collect())
    assert predicted_days["zz"] > 2 * predicted_days["99"]


def test_evaluation_metrics_are_exact(either_spark):
    risks = [
        ("COMPLETED", 0.5),
        ("TERMINATED", 0.5 + 1e-9),
        ("COMPLETED", 0.7),
        ("WITHDRAWN", 0.7),
    ]
    risk_metrics_df = forecasts.evaluate_risk_model(
        frame(either_spark, "overall_status string, risk double", risks)
    )
    assert_same_rows(risk_metrics_df, [(4, 2.5 / 4)])

    train_rows = [
        make_trial(completion_date=f"2015-01-{day:02d}") for day in (2, 3, 7, 31)
    ]
    durations_df = frame(
        either_spark, "actual_days bigint, predicted_days double", [(1, 1.0)]
    )
    duration_metrics_df = forecasts.evaluate_duration_model(
        durations_df, frame(either_spark, "raw_trials", train_rows)
    )
    assert_same_rows(duration_metrics_df, [(1, 0.0, math.log(4))])
