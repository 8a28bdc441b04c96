"""Test queries on small inputs against hand-computed results, independently of their SQL."""

from datetime import date

import pytest

from tests.builders import (
    feed_timestamp,
    make_events_json,
    write_source_file,
    page,
    make_trial,
    make_update,
)
from tests.compare import assert_same_rows
from trialstar.queries import discover_queries


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes rows to a source table and runs the named query on it."""

    def run_query(query_name, table_name, rows):
        write_source_file(tmp_path, table_name, rows)
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_stop_reasons_count_each_abandoned_trial_once_by_latest_event(run):
    def make_terminated_trial(nct_id, *events):
        return make_trial(
            nct_id,
            overall_status="TERMINATED",
            disposition_events=make_events_json(*events),
        )

    records = [
        *[
            make_terminated_trial(
                "T1", ("2015-01-21", "Funding"), ("2015-01-05", "Safety")
            )
        ]
        * 2,
        make_terminated_trial(
            "T2", ("2015-01-11", "Safety"), ("2015-01-11", "Funding")
        ),
        make_terminated_trial("T3", ("2015-01-02", "Safety"), ("2015-01-08", "")),
        make_terminated_trial("T4"),
        make_terminated_trial(None, ("2015-01-02", "Safety")),
        make_trial("T5", disposition_events=make_events_json(("2015-01-02", "Safety"))),
    ]
    reasons_df = run("stop_reasons", "raw_trials", records)
    assert_same_rows(reasons_df, [("Funding", 2, 15.0), ("(none)", 2, 7.0)])


def test_monthly_activity_includes_months_after_window(run):
    after_window = make_trial("T1", start_date="2025-01", completion_date="2025-03-31")
    out_of_range = make_trial(
        "T2", start_date="2009-12-31", study_first_posted_date=date(2027, 1, 1)
    )
    monthly_df = run(
        "monthly_trial_activity", "raw_trials", [after_window, out_of_range]
    ).drop("month_name")
    assert monthly_df.count() == 17 * 12
    assert_same_rows(
        monthly_df.where("started + primary_ended + ended + posted > 0"),
        [
            ("2015-01", 0, 0, 0, 1),
            ("2016-01", 0, 0, 1, 0),
            ("2025-01", 1, 0, 0, 0),
            ("2025-03", 0, 0, 1, 0),
        ],
    )


def test_sponsor_name_variants_match_only_within_sponsor_class(run):
    sponsors = [
        ("NIH", "Acme"),
        ("NIH", "Acme"),
        ("NIH", "ACME."),
        ("FED", "acme"),
        ("", "A cme"),
    ]
    sponsors += [("", "Acme"), ("FED", None), ("FED", "UNKNOWN")]
    records = [
        make_trial(lead_sponsor_class=sponsor_class, lead_sponsor_name=name)
        for sponsor_class, name in sponsors
    ]
    assert_same_rows(
        run("sponsor_name_variants", "raw_trials", records),
        [
            ("NIH", "ACME.", "Acme", "acme", 1, 2),
            ("FED", "Unknown", "UNKNOWN", "unknown", 1, 1),
        ],
    )


def test_cube_counts_multi_phase_trial_once_per_cell(run):
    records = [
        make_trial("T1", phases="PHASE1| PHASE2|PHASE2"),
        make_trial(
            "T2",
            overall_status="WITHDRAWN",
            phases=" ",
            start_date="2009-01",
            enrollment_count=-1,
        ),
        make_trial("T3", overall_status=None),
    ]
    cube_df = run("outcome_cube", "raw_trials", records)
    assert cube_df.count() == 8 * 3 + 6 * 2 + 2
    assert_same_rows(
        cube_df.where("rolled_up IN (1, 14, 15)"),
        [
            (1, "2015", "INDUSTRY", "100-199", "(all)", 1, 1, 0),
            (1, "(none)", "INDUSTRY", "<50", "(all)", 1, 0, 1),
            (14, "(all)", "(all)", "(all)", "PHASE1", 1, 1, 0),
            (14, "(all)", "(all)", "(all)", "PHASE2", 1, 1, 0),
            (14, "(all)", "(all)", "(all)", "(none)", 1, 0, 1),
            (15, "(all)", "(all)", "(all)", "(all)", 2, 1, 1),
        ],
    )


def test_ongoing_trial_is_censored_at_window_end(run):
    records = [
        make_trial(completion_date="2015-01-30"),
        make_trial(completion_date="2015-01-31", overall_status="SUSPENDED"),
        make_trial(start_date="2024-11-01", completion_date="2025-06"),
        make_trial(completion_date="2015-04-01"),
        make_trial(overall_status="RECRUITING"),
        make_trial(overall_status="UNKNOWN"),
        make_trial(completion_date="2014-12-31"),
    ]
    assert_same_rows(
        run("outcome_incidence_curve", "raw_trials", records).drop(
            "lead_sponsor_class"
        ),
        [
            (0, 5, 1, 0, 0.2, 0.0),
            (1, 4, 0, 1, 0.2, 0.2),
            (3, 2, 1, 0, 0.2 + 0.6 / 2, 0.2),
        ],
    )


def test_scorecard_has_exact_medians_and_tied_ranks(run):
    rows = [("A", "COMPLETED", 10), ("A", "TERMINATED", 15), ("B", "COMPLETED", 7)]
    rows += [("B", "COMPLETED", None), (None, "RECRUITING", None), ("C", None, 1)]
    records = [
        make_trial(lead_sponsor_name=n, overall_status=s, enrollment_count=e)
        for n, s, e in rows
    ]
    assert_same_rows(
        run(
            "sponsor_scorecard",
            "raw_trials",
            [*records, make_trial(lead_sponsor_class="")],
        ),
        [
            ("INDUSTRY", "A", 2, 1, 1, 0.5, 0.75, 12.5, 1),
            ("INDUSTRY", "B", 2, 2, 0, 1.0, 0.75, 7.0, 1),
            ("INDUSTRY", "Unknown", 1, 0, 0, None, 0.75, None, 3),
        ],
    )


STATUS_FEED = [
    make_update(5, "T1", 7, overall_status="RECRUITING"),
    *[make_update(4, "T1", 7, overall_status="SUSPENDED")] * 2,
    make_update(9, "T1", 1, late=99, overall_status="RECRUITING"),
    make_update(2, "T1", 2, overall_status=None),
    make_update(3, "T1", 3, overall_status="RECRUITING"),
    make_update(6, "T1", 8),
    make_update(7, None, 9),
]


def test_recurring_status_starts_new_history_period(run):
    assert_same_rows(
        run("status_history", "trial_updates", STATUS_FEED).drop("nct_id"),
        [
            (1, "RECRUITING", None, feed_timestamp(1), feed_timestamp(7), 2),
            (2, "SUSPENDED", "RECRUITING", feed_timestamp(7), feed_timestamp(7), 1),
            (3, "RECRUITING", "SUSPENDED", feed_timestamp(7), feed_timestamp(8), 1),
            (4, "COMPLETED", "RECRUITING", feed_timestamp(8), None, 1),
        ],
    )


def test_transition_percentages_are_computed_per_source_status(run):
    assert_same_rows(
        run("status_transitions", "trial_updates", STATUS_FEED),
        [
            ("RECRUITING", "SUSPENDED", 1, 1, 50.0),
            ("RECRUITING", "COMPLETED", 1, 1, 50.0),
            ("SUSPENDED", "RECRUITING", 1, 1, 100.0),
        ],
    )


def test_page_numbering_follows_latest_tokens_until_chain_breaks(run):
    fetches = [
        page(1, {"nextPageToken": "old"}),
        page(2, {"nextPageToken": "b"}, token=""),
        page(3, {"nextPageToken": "c"}, token="b"),
        page(4, "<html>", token="c"),
        page(5, {}, token="d"),
        page(6, {"nextPageToken": "c"}, run_id=2),
        page(7, {"nextPageToken": "c"}, run_id=2, token="c"),
    ]
    assert_same_rows(
        run("page_chain_audit", "api_pages", fetches),
        [
            (2, 1, 1, 2, False),
            (3, 1, 2, 1, True),
            (5, 1, None, 1, False),
            (6, 2, 1, 1, False),
            (7, 2, 2, 1, False),
        ],
    )
