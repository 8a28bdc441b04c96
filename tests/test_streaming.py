"""Test that streaming results match batch results regardless of order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    feed_timestamp,
    frame,
    write_source_file,
    make_trial,
    make_update,
)
from tests.compare import assert_same_rows
from trialstar.sources.tables import read_table, stream_table
from trialstar.streaming.alerts import AbandonmentAlerts
from trialstar.streaming.quality_gate import QualityGate
from trialstar.streaming.running_totals import ConditionOutcomes, StatusCounts
from trialstar.streaming.seen_updates import SeenUpdateStore


def process_files(job, data_dir, *files):
    """Write each list of rows in ``files`` as a source file and process one per micro-batch."""
    for rows in files:
        write_source_file(data_dir, job.source, rows)
    return job.catch_up(
        stream_table(job.spark, str(data_dir), job.source, files_per_batch=1)
    )


def run_with_failures(job_factory, data_dir):
    """Stream edge-case rows in random order, failing between a batch's write and its commit.

    The last file's modification time is backdated by a month to simulate a moved or restored file.
    """
    job = job_factory()
    rows = generate_edge_case_tables()[job.source]
    random.Random(1).shuffle(rows)
    original_apply_batch = job.apply_batch

    def apply_then_fail(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    job.apply_batch = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        process_files(job, data_dir, rows[0::3], rows[1::3])
    write_source_file(data_dir, job.source, rows[2::3], days_old=30)
    process_files(job_factory(), data_dir)

    parquet_files = set(data_dir.rglob("*.parquet"))
    job = job_factory()
    process_files(job, data_dir)
    assert set(data_dir.rglob("*.parquet")) == parquet_files
    return job


def test_existing_tables_without_checkpoint_raise_error(spark, tmp_path):
    job = StatusCounts(spark, f"{tmp_path}/output")
    job.totals.write(0, job.result())
    with pytest.raises(RuntimeError, match="no progress"):
        process_files(job, tmp_path, [make_update(1, "T1", 1)])


def test_status_counts_retract_previous_status_and_ignore_stale_updates(
    spark, tmp_path
):
    job = StatusCounts(spark, f"{tmp_path}/output")
    initial_updates = [make_update(1, "T1", 1, overall_status="RECRUITING")]
    assert_same_rows(
        process_files(job, tmp_path, initial_updates), [("RECRUITING", 1, 100)]
    )
    newer_updates = [make_update(2, "T1", 9, enrollment_count=40)]
    assert_same_rows(
        process_files(job, tmp_path, newer_updates), [("COMPLETED", 1, 40)]
    )
    stale_updates = [make_update(3, "T1", 5, late=400, overall_status="SUSPENDED")]
    assert_same_rows(
        process_files(job, tmp_path, stale_updates), [("COMPLETED", 1, 40)]
    )
    assert_same_rows(
        process_files(job, tmp_path, [make_update(4, "T1", 9, overall_status=None)]), []
    )


def test_mapping_change_leaves_no_stale_counts(spark, tmp_path):
    def make_job(target):
        mapping_df = frame(spark, "condition_map", [("pox", target)])
        return ConditionOutcomes(spark, f"{tmp_path}/output", mapping_df)

    initial_updates = [make_update(1, "T1", 1, conditions="pox|Pox")]
    assert_same_rows(
        process_files(make_job("Pox"), tmp_path, initial_updates), [("Pox", 1, 1, 0)]
    )
    newer_updates = [make_update(2, "T1", 2, conditions="Gout")]
    assert_same_rows(
        process_files(make_job("Renamed"), tmp_path, newer_updates), [("Gout", 1, 1, 0)]
    )


def test_late_arriving_earlier_update_corrects_alert(spark, tmp_path):
    raw_df = frame(spark, "raw_trials", [make_trial("T1", overall_status=None)])
    job = AbandonmentAlerts(spark, f"{tmp_path}/output", raw_df)
    process_files(job, tmp_path, [make_update(1, "T1", 9, overall_status="TERMINATED")])
    alerts_df = process_files(
        job, tmp_path, [make_update(2, "T1", 3, late=400, overall_status="SUSPENDED")]
    )
    assert_same_rows(alerts_df, [("T1", 2, feed_timestamp(3), "SUSPENDED", "Acme")])


def test_quality_gate_stages_valid_updates_and_quarantines_invalid_unchanged(
    spark, tmp_path
):
    job = QualityGate(spark, f"{tmp_path}/output")
    valid = make_update(1, "T1", 1, start_date="2015-03")
    invalid = make_update(2, None, 1, start_date="soon")
    process_files(job, tmp_path, [valid, invalid], [], [invalid, valid])
    assert [str(row.start_date) for row in job.staged.read().collect()] == [
        "2015-03-01"
    ]
    assert_same_rows(
        job.quarantine.read(), [(*invalid.values(), "id_null,start_date_null")]
    )


def test_deduplication_reads_logarithmic_number_of_state_dirs(spark, tmp_path):
    store = SeenUpdateStore(spark, str(tmp_path))
    updates = [make_update(1000 * i, "T1", 12 * i) for i in range(20)]
    for batch_id in range(19):
        store.add(frame(spark, "trial_updates", [updates[batch_id]]), batch_id)
        state_dirs = {
            file.rpartition("/")[0] for file in store.before(batch_id + 1).inputFiles()
        }
        assert len(state_dirs) == (batch_id + 1).bit_count()
    for batch_id in (7, 19):
        deduplicated_df = store.first_deliveries(
            frame(spark, "trial_updates", updates * 2), batch_id
        )
        assert_same_rows(deduplicated_df, [row.values() for row in updates[batch_id:]])
