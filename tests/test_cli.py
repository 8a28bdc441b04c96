"""End-to-end CLI tests, from landed API pages to a reconciled export."""

import json
import os

import pytest

from tests.builders import write_source_file, page, make_study, make_trial, make_update
from tests.compare import assert_same_rows
from trialstar import cli


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, replacing ``@`` with ``tmp_path``."""
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    (tmp_path / "map.csv").write_text(
        "condition_name_raw,condition_name_normalized\nfever,Fever\n"
    )
    write_source_file(
        tmp_path,
        "api_pages",
        [page(1, {"studies": [make_study("T1"), make_study("T2", "WITHDRAWN")]})],
    )
    write_source_file(
        tmp_path,
        "raw_trials",
        [make_trial("T1"), make_trial("T1", overall_status=None)],
    )
    write_source_file(tmp_path, "trial_updates", [make_update(1, "T1", 0)])
    return lambda command: cli.main(command.replace("@", str(tmp_path)).split())


def test_commands_run_end_to_end_and_exit_nonzero_on_failure(spark, run, tmp_path):
    assert (
        run("extract --landing @/api_pages.parquet --warehouse @/dw --output @/out")
        == 0
    )
    mart_args = "--raw raw.raw_trials --warehouse @/dw"
    assert run(f"build {mart_args} --mapping @/map.csv") == 0
    assert run(f"check {mart_args} --output @/out") == 0
    assert run("--top-countries 3 report --warehouse @/dw --output @/out") == 0
    assert run(f"document {mart_args} --output @/out") == 0
    assert (
        run("dashboard --warehouse @/dw --slice status Withdrawn --output @/out") == 0
    )
    dashboard_df = spark.read.parquet(f"{tmp_path}/out/dashboard")
    assert {
        (row.total_trials, row.abandoned_trials) for row in dashboard_df.collect()
    } == {(1, 1)}
    assert run(f"export {mart_args} --export @/export") == 0
    assert run("tie-out --raw raw.raw_trials --export @/export --output @/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out/overview").first().total_trials == 2

    assert (
        run("tie-out --raw @/raw_trials.parquet --export @/export --output @/out") == 1
    )
    spark.sql("INSERT INTO marts.dim_country VALUES (NULL, 'Nowhere')")
    assert run(f"check {mart_args} --output @/out") == 1


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("query --name rates_by_phase --data @", "rates_by_phase"),
        ("write-csv --raw @/raw_trials.parquet", "raw_trials_csv"),
        (
            "load-csv --csv @/map.csv --warehouse @/dw --raw-schema from_csv",
            "bad_lines",
        ),
        (
            "load-mapping --mapping @/map.csv --warehouse @/dw --raw-schema seeds",
            "mapping_flaws",
        ),
        ("dedupe --raw @/raw_trials.parquet", "deduped_trials"),
        (
            "--window 2015-01-01 2015-12-31 quarantine --raw @/raw_trials.parquet",
            "clean_trials",
        ),
        (
            "upsert --raw @/raw_trials.parquet --updates @/trial_updates.parquet",
            "current_trials",
        ),
        ("status-history --updates @/trial_updates.parquet", "status_history"),
        ("stream-alerts --data @", "abandonment_alerts/alerts"),
    ],
)
def test_command_writes_output_table(run, tmp_path, line, table):
    assert run(f"{line} --output @/out") == 0
    assert list((tmp_path / "out" / table).rglob("_SUCCESS"))


def test_publish_upserts_writes_merged_updates_to_raw_table(spark, run):
    publish_command = (
        "publish-upserts --merged @/out --warehouse @/dw --raw-schema merged"
    )
    with pytest.raises(ValueError, match="nothing to publish"):
        run(publish_command)
    run(
        "upsert --raw @/raw_trials.parquet --updates @/trial_updates.parquet --output @/out"
    )
    run(publish_command)
    assert [row.asDict() for row in spark.table("merged.raw_trials").collect()] == [
        make_trial("T1")
    ]


def test_resume_extract_incrementally_loads_json_files_into_marts(spark, run, tmp_path):
    def run_resume_extract():
        schema_args = "--warehouse @/dw --raw-schema resumed --schema resumed_marts"
        assert (
            run(
                f"resume-extract --files @/in --progress @/out --mapping @/map.csv {schema_args}"
            )
            == 0
        )
        return spark.table("resumed_marts.fct_trials").select(
            "nct_id", "overall_status"
        )

    responses_dir = tmp_path / "in" / "responses" / "run 1"
    fetches_dir = tmp_path / "in" / "fetches"
    responses_dir.mkdir(parents=True)
    (responses_dir / "1.json").write_text(
        json.dumps({"studies": [make_study("T1"), make_study(None)]}, indent=2)
    )
    assert_same_rows(run_resume_extract(), [("T1", "COMPLETED")])

    (responses_dir / "2.json").write_text(
        json.dumps({"studies": [make_study("T1", "OLDER"), make_study("T2")]})
    )
    os.utime(responses_dir / "2.json", (1e9, 1e9))
    fetches_dir.mkdir()
    # The second line is deliberately truncated to simulate a corrupt record.
    log_line = json.dumps(
        page(1, {"studies": [make_study("T2", "WITHDRAWN")]}), default=str
    )
    (fetches_dir / "log.json").write_text(f"{log_line}\n{log_line[:30]}")
    assert_same_rows(run_resume_extract(), [("T1", "COMPLETED"), ("T2", "WITHDRAWN")])
    for quarantine_table in ("unreadable_pages", "studies_without_id"):
        assert (
            spark.read.parquet(f"{tmp_path}/out/page_ingest/{quarantine_table}").count()
            == 1
        )


def test_publish_pages_writes_streamed_trials_to_raw_table(spark, run):
    run("stream-pages --data @ --output @/out")
    run("publish-pages --progress @/out --warehouse @/dw --raw-schema streamed")
    assert_same_rows(
        spark.table("streamed.raw_trials").select("nct_id"), [("T1",), ("T2",)]
    )


def test_command_rejects_unsupported_option(run, capsys):
    with pytest.raises(SystemExit):
        run(
            "--window 2015-01-01 2015-12-31 query --name stg_trials --data @ --output @/out"
        )
    assert "does not follow --window" in capsys.readouterr().err


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert (
        "top_countries\n    Outcome rates of the ten countries"
        in capsys.readouterr().out
    )
