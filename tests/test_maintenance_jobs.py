"""Test raw table repair jobs and incremental updates to stored tables."""

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import frame, page, make_study, make_trial, make_update
from tests.compare import assert_matches_sql, assert_same_rows
from trialstar.jobs import incremental, repairs
from trialstar.jobs.mapping_upkeep import apply_proposals
from trialstar.jobs.star_refresh import IncrementalStar, summarize_keys_by_trial
from trialstar.plans.updates.changes import explode_trial_links
from trialstar.schemas import RAW_COLUMNS
from trialstar.sources.catalog import Schema
from trialstar.sources.mapping_csv import read_mapping
from trialstar.sources.tables import read_table, reads_from


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_trials")


@pytest.fixture
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "trial_updates")


def test_dedupe_keeps_records_intact_and_is_idempotent(spark, raw, tmp_path):
    repairs.dedupe(raw, f"{tmp_path}/first")
    first = spark.read.parquet(f"{tmp_path}/first/deduped_trials")
    assert first.columns == list(RAW_COLUMNS)
    assert set(first.collect()) <= set(raw.collect())
    assert_same_rows(
        first.select("nct_id"), raw.select("nct_id").dropna().distinct().collect()
    )
    without_id = spark.read.parquet(f"{tmp_path}/first/trials_without_id")
    assert_same_rows(without_id, raw.where("nct_id IS NULL").collect())

    repairs.dedupe(first, f"{tmp_path}/second")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/second/deduped_trials"), first.collect()
    )


def test_dedupe_preserves_data_when_reading_from_output_path(spark, raw, tmp_path):
    repairs.dedupe(raw, str(tmp_path))
    before = spark.read.parquet(f"{tmp_path}/deduped_trials").collect()
    deduped = repairs.dedupe(
        spark.read.parquet(f"{tmp_path}/deduped_trials"), str(tmp_path)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/deduped_trials"), before)
    assert_same_rows(deduped, [(*record, 1, 1) for record in before])


def test_dedupe_scans_input_three_times_and_returns_written_table(spark, tmp_path):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    records = [make_trial(f"T{i}") for i in range(50)] + [
        make_trial("T1"),
        make_trial(None),
    ]
    raw = frame(spark, "raw_trials", records)
    deduped = repairs.dedupe(raw.mapInArrow(count_rows, raw.schema), str(tmp_path))
    assert len(deduped.collect()) == 50
    assert n_read.value == 3 * len(records)
    assert reads_from(deduped, f"{tmp_path}/deduped_trials")


def test_dedupe_counts_duplicates_and_quarantines_null_ids(either_spark, tmp_path):
    single = make_trial("T0", enrollment_count=None)
    blank = make_trial("")
    frequent = make_trial("T1", brief_title="A")
    rare = make_trial("T1", brief_title="Z")
    lesser = make_trial("T2")
    greater = make_trial("T2", brief_title="")
    without_id = [make_trial(None)] * 3 + [
        make_trial(None, brief_title="A"),
        dict.fromkeys(RAW_COLUMNS),
    ]
    records = [
        single,
        blank,
        blank,
        frequent,
        rare,
        frequent,
        lesser,
        greater,
        *without_id,
    ]
    deduped = repairs.dedupe(frame(either_spark, "raw_trials", records), str(tmp_path))
    expected = [(single, 1, 1), (blank, 2, 1), (frequent, 3, 2), (greater, 2, 2)]
    assert_same_rows(
        deduped, [(*record.values(), *counts) for record, *counts in expected]
    )
    quarantined = either_spark.read.parquet(f"{tmp_path}/trials_without_id")
    assert_same_rows(quarantined, [record.values() for record in without_id])


def test_dedupe_runs_in_place_after_append_but_rejects_quarantine_input(
    spark, tmp_path
):
    raw = frame(
        spark, "raw_trials", [make_trial("T1"), make_trial("T2"), make_trial(None)]
    )
    repairs.dedupe(raw, str(tmp_path))
    with pytest.raises(ValueError, match="cannot replace"):
        repairs.dedupe(
            spark.read.parquet(f"{tmp_path}/trials_without_id"), str(tmp_path)
        )

    path = f"{tmp_path}/deduped_trials"
    raw.where("nct_id = 'T1'").write.mode("append").parquet(path)
    deduped = repairs.dedupe(spark.read.parquet(path), str(tmp_path))
    assert_same_rows(deduped.select("nct_id", "n_copies"), [("T1", 2), ("T2", 1)])
    assert_same_rows(spark.read.parquet(path), raw.dropna(subset="nct_id").collect())


def test_every_record_is_either_clean_or_quarantined(spark, raw, tmp_path):
    repairs.quarantine(raw, str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/clean_trials")
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_trials")
    assert_same_rows(clean.union(quarantined.select(*RAW_COLUMNS)), raw.collect())
    assert not clean.isEmpty()
    assert repairs.quarantine(clean, f"{tmp_path}/again").isEmpty()


def test_backfill_changes_only_missing_purposes(spark, tmp_path):
    def make_study_with_purpose(nct_id, purpose):
        return make_study(
            nct_id, designModule={"designInfo": {"primaryPurpose": purpose}}
        )

    records = [
        make_trial("T1"),
        make_trial("T1"),
        make_trial("T2", primary_purpose="OWN"),
        make_trial(None),
    ]
    pages = [
        page(
            1,
            {
                "studies": [
                    make_study_with_purpose("T1", "OLD"),
                    make_study_with_purpose("T1", "NEW"),
                    make_study_with_purpose("T2", "FOUND"),
                ]
            },
        ),
        page(
            2,
            {
                "studies": [
                    make_study_with_purpose("T1", ""),
                    make_study_with_purpose(None, "NOBODY'S"),
                ]
            },
        ),
    ]
    backfilled = repairs.backfill_purpose(
        frame(spark, "raw_trials", records),
        frame(spark, "api_pages", pages),
        str(tmp_path),
    )
    expected = [make_trial("T1", primary_purpose="NEW")] * 2 + records[2:]
    assert_same_rows(backfilled, [record.values() for record in expected])


def test_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, raw, updates, awkward_dir, tmp_path
):
    table = incremental.CurrentTrialsTable(spark, str(tmp_path))
    table.load(raw)
    early, late = incremental.split_by_arrival(updates, 2)
    table.merge(late)
    before_failure = table.read().collect()

    with pytest.raises(Exception, match="stopped"):
        table.merge(
            early.withColumn("brief_title", raise_error("stopped").cast("string"))
        )
    assert_same_rows(table.read(), before_failure)

    for batch in (early, late, early):
        table.merge(batch)
    assert_matches_sql(table.read(), "upsert_trial_updates", awkward_dir)


def test_upsert_quarantines_null_ids(spark, raw, updates, tmp_path):
    incremental.upsert(raw, updates, str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/updates_without_id")
    assert_same_rows(quarantined, updates.where("nct_id IS NULL").collect())


def test_refreshed_links_match_full_reload(spark, raw, updates, tmp_path):
    reloaded = (
        explode_trial_links(incremental.upsert(raw, updates, str(tmp_path)))
        .distinct()
        .collect()
    )
    changes = incremental.refresh_links(raw, updates, str(tmp_path))
    links = incremental.TrialLinksTable(spark, str(tmp_path))
    assert_same_rows(links.read(), reloaded)

    links.apply(changes)
    assert incremental.refresh_links(raw, updates, str(tmp_path)).isEmpty()
    assert_same_rows(links.read(), reloaded)


def test_links_are_deduplicated_for_unique_duplicate_and_hot_keys(
    either_spark, tmp_path
):
    # The truncated countries list is synthetic test data.
    records = [make_trial(f"T{i}", conditions=f"Pox| Pox||C{i}") for i in range(400)]
    records += [
        make_trial("T1"),
        make_trial("T1"),
        make_trial("T2", countries='["Nor', phases=None),
        make_trial(""),
    ]
    records += [
        make_trial(key, conditions=f"C{i % 50}")
        for i in range(150)
        for key in ("HOT", None)
    ]
    raw = frame(either_spark, "raw_trials", records).repartition(5)
    links = incremental.TrialLinksTable(either_spark, str(tmp_path))
    links.load(raw)
    assert_same_rows(links.read(), set(explode_trial_links(raw).collect()))

    feed = [
        make_update(i, key, 1, conditions="C1|New")
        for i, key in enumerate(["HOT", "T1", "T999"])
    ]
    updates = frame(either_spark, "trial_updates", feed)
    links.apply(links.refresh(updates))
    unchanged = explode_trial_links(raw.where("nct_id NOT IN ('HOT', 'T1')"))
    assert_same_rows(
        links.read(), set(unchanged.union(explode_trial_links(updates)).collect())
    )


def test_late_arriving_stale_update_does_not_restore_old_links(spark, tmp_path):
    raw = frame(spark, "raw_trials", [make_trial("T1", conditions="Fever")])

    def apply_batch(*batch):
        batch_df = frame(spark, "trial_updates", batch)
        changes = incremental.refresh_links(raw, batch_df, str(tmp_path))
        return changes.select("item_value", "change_type")

    newer = make_update(1, "T1", 9, conditions="Pox")
    older = make_update(2, "T1", 3, late=400)
    assert_same_rows(apply_batch(newer), [("Fever", "remove"), ("Pox", "add")])
    assert_same_rows(apply_batch(older), [])
    assert_same_rows(
        apply_batch(older, make_update(3, "T1", 10, conditions=None)),
        [("Pox", "remove")],
    )


def test_sponsor_ids_are_stable_and_rerun_appends_nothing(spark, tmp_path):
    raw = frame(
        spark,
        "raw_trials",
        [make_trial(lead_sponsor_name=name) for name in ("M", None)],
    )
    feed = [
        make_update(i, "T1", i, lead_sponsor_name=name) for i, name in enumerate("ZMBA")
    ]

    def extend(n_updates):
        batch_df = frame(spark, "trial_updates", feed[:n_updates])
        dimension = incremental.extend_sponsors(raw, batch_df, str(tmp_path))
        return dict(dimension.select("sponsor_id", "sponsor_name").collect())

    assert extend(3) == {1: "M", 2: "Unknown", 3: "Z", 4: "B"}
    assert extend(4) == {1: "M", 2: "Unknown", 3: "Z", 4: "B", 5: "A"}
    files = set(tmp_path.rglob("*"))
    assert len(extend(4)) == 5
    assert set(tmp_path.rglob("*")) == files


def test_star_surrogate_keys_are_stable_across_failure_retry_and_late_update(
    spark, tmp_path, monkeypatch
):
    mapping = frame(spark, "condition_map", [("Zoster", "Ague")])
    star = IncrementalStar(spark, str(tmp_path))
    star.load(
        frame(
            spark,
            "raw_trials",
            [make_trial("T1"), make_trial("T1"), make_trial("T2"), make_trial("T2")],
        ),
        mapping,
    )
    changed = {
        "overall_status": "WITHDRAWN",
        "conditions": "Boil|Zoster|Boil",
        "countries": "[]",
    }
    first_batch = frame(
        spark,
        "trial_updates",
        [make_update(1, "T1", 9, **changed), make_update(2, None, 8, conditions="Pox")],
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(star._by_trial["brg_trial_country"], "merge", lambda *_: 1 / 0)
        star.apply(first_batch, mapping)
    star.apply(first_batch, mapping)
    late_updates = [
        make_update(3, "T1", 1, late=99, lead_sponsor_name="Z"),
        make_update(4, "T3", 101, lead_sponsor_name="A"),
    ]
    star.apply(frame(spark, "trial_updates", late_updates), mapping)
    assert_same_rows(
        summarize_keys_by_trial(star.read()),
        [
            ("T1", 1, 0, 1, "2", "1", "1", "3,4,4", "", "1"),
            ("T2", 2, 2, 0, "1,1", "1,1", "1,1", "1,1", "1,1", "1,1"),
            ("T3", 1, 1, 0, "1", "3", "1", "1", "1", "1"),
        ],
    )


def test_proposals_extend_mapping_without_overriding_curated_entries(spark, tmp_path):
    raw = frame(spark, "raw_trials", [make_trial(conditions="pox|pox|POX|Pox|p-ox")])
    curated = [("pox", "Variola"), ("POX", "Other"), (None, "Pox")]
    target = Schema.scratch(spark, "marts")
    impact = apply_proposals(
        raw, frame(spark, "condition_map", curated), target, str(tmp_path)
    )
    assert_same_rows(
        impact.select("condition_name", "total_before", "total_after"),
        [("Variola", 2, 3), ("Other", 1, 1), ("Pox", 1, 1), ("p-ox", 1, 0)],
    )
    extended = read_mapping(spark, f"{tmp_path}/extended_mapping_csv")
    assert_same_rows(extended, [*curated[:2], ("p-ox", "Variola")])
    declined = spark.read.parquet(f"{tmp_path}/declined_proposals")
    assert_same_rows(declined.select("condition_name_raw"), [("POX",), ("Pox",)])
    assert (
        target.open_table("brg_trial_condition")
        .where("condition_name = 'Variola'")
        .count()
        == 3
    )
