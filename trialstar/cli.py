"""Run the trial outcome warehouse jobs.

TABLE is either a catalog table name, such as raw.raw_trials, or a Parquet path.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialstar.jobs import (
    incremental,
    ingest,
    learning,
    repairs,
    reports,
    resume,
    warehouse,
)
from trialstar.jobs.mapping_upkeep import apply_proposals as apply_mapping_proposals
from trialstar.jobs.refresh import refresh as refresh_warehouse
from trialstar.jobs.star_refresh import refresh_star as refresh_stored_star
from trialstar.plans.outcomes.dashboard import dashboard as dashboard_bars
from trialstar.plans.star.fact import DATE_ROLES
from trialstar.plans.star.models import FACT, Models
from trialstar.queries import discover_queries
from trialstar.schemas import RAW_COLUMNS
from trialstar.session import get_session
from trialstar.settings import DEFAULTS, DateRange, Settings, Support
from trialstar.sources import raw_csv
from trialstar.sources.catalog import Schema, parquet_table_identifier
from trialstar.sources.mapping_csv import read_mapping
from trialstar.sources.pages import read_landing
from trialstar.sources.tables import read_table, stream_table, write_table
from trialstar.streaming.alerts import AbandonmentAlerts
from trialstar.streaming.daily_outcomes import DailyOutcomes
from trialstar.streaming.job import StreamingJob
from trialstar.streaming.page_ingest import PageIngest
from trialstar.streaming.quality_gate import QualityGate
from trialstar.streaming.running_totals import ConditionOutcomes, StatusCounts

_OPTIONS = {
    "--landing": {
        "metavar": "PATH",
        "help": "landed pages: Parquet, or files that end in .json",
    },
    "--csv": {"metavar": "PATH", "help": "CSV files of raw records"},
    "--raw": {"metavar": "TABLE", "help": "the raw trial records"},
    "--updates": {"metavar": "TABLE", "help": "the re-extracted records"},
    "--mapping": {
        "metavar": "PATH",
        "help": "the condition mapping, as CSV or Parquet",
    },
    "--data": {"metavar": "DIR", "help": "a folder with source tables as NAME.parquet"},
    "--warehouse": {
        "metavar": "DIR",
        "help": "the folder under which the schemas are stored",
    },
    "--export": {"metavar": "DIR", "help": "the folder of the exported marts"},
    "--output": {
        "metavar": "DIR",
        "help": "the folder in which the job writes its tables",
    },
    "--merged": {"metavar": "DIR", "help": "the output folder of upsert"},
    "--files": {
        "metavar": "DIR",
        "help": "a folder with JSON files in responses/ or fetches/",
    },
    "--progress": {
        "metavar": "DIR",
        "help": "where the page ingest keeps its progress and tables",
    },
    "--raw-schema": {"default": "raw", "help": "the schema of the loaded tables"},
    "--schema": {"default": "marts", "help": "the schema of the models"},
    "--every": {
        "default": None,
        "help": "keep running at this interval, such as '1 minute'",
    },
    "--name": {
        "metavar": "QUERY",
        "choices": discover_queries(),
        "help": "one of those below",
    },
    "--date-role": {
        "default": "date_id_start",
        "choices": DATE_ROLES,
        "help": "tells the years",
    },
    "--slice": {
        "default": [],
        "action": "append",
        "nargs": 2,
        "metavar": ("VISUAL", "LABEL"),
        "help": "keep the trials of this bar; may be given several times",
    },
}

# Map each Settings field to its value constructor and argparse options.
_DATE_RANGE_ARG = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}
_SIZE_ARG = {"nargs": 2, "type": int, "metavar": ("ROWS", "PERCENT")}
_INT_ARG = {"nargs": 1, "type": int, "metavar": "N"}
_DATE_ARG = {"nargs": 1, "type": date.fromisoformat, "metavar": "DAY"}
_SETTING_OPTIONS = {
    "window": (DateRange, _DATE_RANGE_ARG | {"help": "the period under study"}),
    "calendar": (
        DateRange,
        _DATE_RANGE_ARG | {"help": "the days of the date dimension"},
    ),
    "group_support": (
        Support,
        _SIZE_ARG | {"help": "the size from which a group is compared"},
    ),
    "country_support": (
        Support,
        _SIZE_ARG | {"help": "the size from which a country is major"},
    ),
    "top_conditions": (
        int,
        _INT_ARG | {"help": "how many conditions the report shows"},
    ),
    "top_countries": (int, _INT_ARG | {"help": "how many countries the report shows"}),
    "model_cutoff": (
        lambda value: value,
        _DATE_ARG | {"help": "models learn from trials posted before"},
    ),
}
_DATE_RANGE_SETTINGS = ("window", "calendar")


@dataclass(frozen=True)
class Run:
    """Spark session and parsed arguments for one CLI run, with accessors for job inputs."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def settings(self) -> Settings:
        return replace(DEFAULTS, **_get_setting_overrides(self.args))

    @property
    def raw(self) -> DataFrame:
        return self.spark.table(_table_identifier(self.args.raw)).select(*RAW_COLUMNS)

    @property
    def updates(self) -> DataFrame:
        return self.spark.table(_table_identifier(self.args.updates))

    @property
    def mapping(self) -> DataFrame:
        return read_mapping(self.spark, self.args.mapping)

    @property
    def models(self) -> Models:
        target_schema = self.schema(self.args.schema)
        return warehouse.open_models(
            _table_identifier(self.args.raw), target_schema, self.settings
        )

    @property
    def marts(self) -> Models:
        return warehouse.open_marts(self.schema(self.args.schema))

    def schema(self, name: str) -> Schema:
        return Schema.create(self.spark, name, f"{self.args.warehouse}/{name}")

    def follow(self, job: StreamingJob) -> None:
        stream_df = stream_table(self.spark, self.args.data, job.source)
        job.start(stream_df, self.args.every).awaitTermination()


Command = Callable[[Run], int | None]
_COMMANDS: dict[Command, tuple[Sequence[str], Sequence[str]]] = {}


def _register_command(
    *options: str, choices: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a subcommand with its options and supported ``Settings`` fields (``choices``)."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = options, choices
        return command

    return register


@_register_command(
    "--landing",
    "--mapping",
    "--warehouse",
    "--schema",
    "--export",
    choices=_DATE_RANGE_SETTINGS,
)
def refresh(run: Run) -> None:
    """Run the full pipeline: ingest landed pages, then build, test and export the marts."""
    target_schema = run.schema(run.args.schema)
    refresh_warehouse(
        run.args.landing, run.mapping, target_schema, run.args.export, run.settings
    ).show()


@_register_command("--landing", "--warehouse", "--raw-schema", "--output")
def extract(run: Run) -> None:
    """Flatten landed API pages and write them to the raw table and CSV."""
    ingest.extract_pages(
        run.args.landing, run.args.output, run.schema(run.args.raw_schema)
    )


@_register_command(
    "--files",
    "--progress",
    "--mapping",
    "--warehouse",
    "--raw-schema",
    "--schema",
    choices=_DATE_RANGE_SETTINGS,
)
def resume_extract(run: Run) -> None:
    """Ingest JSON files added since the last run and rebuild the warehouse."""
    schemas = run.schema(run.args.raw_schema), run.schema(run.args.schema)
    resume.resume_extract(
        run.args.files, run.args.progress, run.mapping, *schemas, run.settings
    )


@_register_command("--progress", "--warehouse", "--raw-schema")
def publish_pages(run: Run) -> None:
    """Overwrite the raw table with the trials ingested by stream-pages for the next build."""
    resume.publish_ingested(run.args.progress, run.schema(run.args.raw_schema))


@_register_command("--csv", "--warehouse", "--raw-schema", "--output")
def load_csv(run: Run) -> None:
    """Load CSV files into the raw table and quarantine invalid lines."""
    lines_df = raw_csv.read_lines(run.spark, run.args.csv)
    ingest.load_csv(lines_df, run.args.output, run.schema(run.args.raw_schema))


@_register_command("--raw", "--output")
def write_csv(run: Run) -> None:
    """Write raw records as CSV, one line per record."""
    raw_csv.write_csv(run.raw, run.args.output)


@_register_command("--mapping", "--warehouse", "--raw-schema", "--output")
def load_mapping(run: Run) -> None:
    """Load the condition mapping and report its data quality issues."""
    ingest.load_mapping(
        run.args.mapping, run.args.output, run.schema(run.args.raw_schema)
    )


@_register_command(
    "--raw", "--mapping", "--warehouse", "--schema", choices=_DATE_RANGE_SETTINGS
)
def build(run: Run) -> None:
    """Build the staging, dimension, fact and bridge models."""
    target_schema = run.schema(run.args.schema)
    models = warehouse.build(
        _table_identifier(run.args.raw), run.mapping, target_schema, run.settings
    )
    warehouse.describe(models).show(truncate=False)


@_register_command("--raw", "--warehouse", "--schema", "--output", choices=["window"])
def check(run: Run) -> int:
    """Run the 45 data tests; exit with 1 if any fails."""
    return int(warehouse.check(run.models, run.args.output).n_failed > 0)


@_register_command("--raw", "--warehouse", "--schema", "--export")
def export(run: Run) -> None:
    """Export the twelve marts as Parquet."""
    warehouse.audit_export(warehouse.export(run.models, run.args.export)).show(
        truncate=40
    )


@_register_command(
    "--warehouse",
    "--schema",
    "--output",
    choices=["group_support", "top_conditions", "top_countries"],
)
def report(run: Run) -> None:
    """Write the outcome report for all six factors using only the marts."""
    reports.publish_report(run.marts, run.args.output, run.settings)


@_register_command(
    *("--warehouse", "--schema", "--slice", "--date-role", "--output"),
    choices=["group_support", "country_support"],
)
def dashboard(run: Run) -> None:
    """Write the measures for each dashboard bar, optionally filtered by slicers."""
    slicers = {}
    for visual, label in run.args.slice:
        slicers.setdefault(visual, []).append(label)
    dashboard_df = dashboard_bars(run.marts, slicers, run.args.date_role, run.settings)
    write_table(dashboard_df, run.args.output, "dashboard")


@_register_command("--raw", "--warehouse", "--schema", "--output")
def document(run: Run) -> None:
    """Write the data dictionary for the fourteen models."""
    dictionary_df = warehouse.data_dictionary(run.models, run.schema(run.args.schema))
    write_table(dictionary_df, run.args.output, "data_dictionary")


@_register_command("--raw", "--export", "--output", choices=["window"])
def tie_out(run: Run) -> int:
    """Reconcile the export with the raw table; exit with 1 if any metric differs."""
    exported_tables = {
        t: run.spark.read.parquet(f"{run.args.export}/{t}")
        for t in (FACT, "dim_status")
    }
    reconciliation_df = reports.tie_out_export(
        run.raw, exported_tables, run.args.output, run.settings
    )
    return int(not reconciliation_df.where("NOT is_match").isEmpty())


@_register_command("--raw", "--output")
def dedupe(run: Run) -> None:
    """Deduplicate the raw records, keeping one per trial."""
    repairs.dedupe(run.raw, run.args.output)


@_register_command("--raw", "--output", choices=["window"])
def quarantine(run: Run) -> None:
    """Separate valid records from those that fail a validation rule."""
    repairs.quarantine(run.raw, run.args.output, run.settings)


@_register_command("--raw", "--landing", "--output")
def backfill_purpose(run: Run) -> None:
    """Backfill the primary purpose from landed API pages."""
    repairs.backfill_purpose(
        run.raw, read_landing(run.spark, run.args.landing), run.args.output
    )


@_register_command("--raw", "--updates", "--output")
def upsert(run: Run) -> None:
    """Merge updates into a stored copy of the raw table."""
    incremental.upsert(run.raw, run.updates, run.args.output)


@_register_command("--merged", "--warehouse", "--raw-schema")
def publish_upserts(run: Run) -> None:
    """Overwrite the raw table with the merged records for the next build."""
    table = incremental.CurrentTrialsTable(run.spark, run.args.merged)
    table.publish(run.schema(run.args.raw_schema))


@_register_command("--raw", "--updates", "--output")
def refresh_links(run: Run) -> None:
    """Insert and delete bridge table rows for updated trials."""
    incremental.refresh_links(run.raw, run.updates, run.args.output)


@_register_command("--raw", "--updates", "--output")
def extend_sponsors(run: Run) -> None:
    """Add new sponsors to the sponsor dimension, preserving existing surrogate keys."""
    incremental.extend_sponsors(run.raw, run.updates, run.args.output)


@_register_command(
    "--raw",
    "--updates",
    "--mapping",
    "--output",
    "--export",
    choices=_DATE_RANGE_SETTINGS,
)
def refresh_star(run: Run) -> None:
    """Apply updates to the stored marts, preserving surrogate keys, and export the marts."""
    marts = refresh_stored_star(
        run.raw, run.updates, run.mapping, run.args.output, run.settings
    )
    warehouse.export(marts, run.args.export)


@_register_command("--updates", "--output")
def status_history(run: Run) -> None:
    """Write each trial's status periods."""
    incremental.rebuild_status_history(run.updates, run.args.output)


@_register_command("--raw", "--output")
def suggest_mapping(run: Run) -> None:
    """Write proposed mappings between near-duplicate condition names as CSV."""
    learning.suggest_mapping(run.raw, run.args.output)


@_register_command("--raw", "--mapping", "--warehouse", "--schema", "--output")
def apply_proposals(run: Run) -> None:
    """Add the proposed mappings to the curated mapping and rebuild the condition models."""
    apply_mapping_proposals(
        run.raw, run.mapping, run.schema(run.args.schema), run.args.output
    )


@_register_command("--raw", "--mapping", "--output")
def match_conditions(run: Run) -> None:
    """Train on the existing mapping to predict normalized names for unmapped conditions."""
    learning.match_conditions(run.raw, run.mapping, run.args.output)


@_register_command("--raw", "--output", choices=["model_cutoff"])
def score_risks(run: Run) -> None:
    """Score abandonment risk for trials posted on or after the model cutoff."""
    learning.score_risks(run.raw, run.args.output, run.settings)


@_register_command("--raw", "--output", choices=["model_cutoff"])
def forecast_durations(run: Run) -> None:
    """Forecast durations for trials posted on or after the model cutoff."""
    learning.forecast_durations(run.raw, run.args.output, run.settings)


@_register_command("--data", "--output", "--every")
def stream_pages(run: Run) -> None:
    """Stream API pages and keep the latest version of each trial."""
    run.follow(PageIngest(run.spark, run.args.output))


@_register_command("--data", "--output", "--every", choices=["window"])
def stream_gate(run: Run) -> None:
    """Stream updates, staging valid records and quarantining invalid ones."""
    run.follow(QualityGate(run.spark, run.args.output, run.settings))


@_register_command("--data", "--output", "--every")
def stream_statuses(run: Run) -> None:
    """Maintain the status distribution from the update stream."""
    run.follow(StatusCounts(run.spark, run.args.output))


@_register_command("--data", "--output", "--every")
def stream_conditions(run: Run) -> None:
    """Maintain outcome counts per condition from the update stream."""
    mapping_df = read_table(run.spark, run.args.data, "condition_map")
    run.follow(ConditionOutcomes(run.spark, run.args.output, mapping_df))


@_register_command("--data", "--output", "--every")
def stream_days(run: Run) -> None:
    """Maintain daily metrics from the update stream."""
    run.follow(DailyOutcomes(run.spark, run.args.output))


@_register_command("--data", "--output", "--every")
def stream_alerts(run: Run) -> None:
    """Emit an alert when an open trial is reported as abandoned."""
    raw_df = read_table(run.spark, run.args.data, "raw_trials")
    run.follow(AbandonmentAlerts(run.spark, run.args.output, raw_df))


@_register_command("--name", "--data", "--output")
def query(run: Run) -> None:
    """Run a named query, write its result and show the first rows."""
    result_df = discover_queries()[run.args.name](run.spark, run.args.data)
    write_table(result_df, run.args.output, run.args.name).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if unsupported := _get_setting_overrides(args).keys() - set(args.choices):
        parser.error(
            f"this command does not follow {', '.join(map(_option, sorted(unsupported)))}"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(Run(get_session(args.master), args)) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialstar", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, if spark-submit does not say"
    )
    for name, (_, arg_spec) in _SETTING_OPTIONS.items():
        parser.add_argument(_option(name), **arg_spec)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (options, supported_settings) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command, choices=supported_settings)
        for option in options:
            arg_spec = _OPTIONS[option]
            subparser.add_argument(
                option, required="default" not in arg_spec, **arg_spec
            )
    return parser


def _option(choice: str) -> str:
    return f"--{choice.replace('_', '-')}"


def _get_setting_overrides(args: argparse.Namespace) -> dict[str, object]:
    """Return the ``Settings`` overrides from the command line, keyed by field name."""
    arg_values = {name: getattr(args, name) for name in _SETTING_OPTIONS}
    return {
        name: _SETTING_OPTIONS[name][0](*values)
        for name, values in arg_values.items()
        if values
    }


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}"
        for name, query_fn in discover_queries().items()
    )


def _table_identifier(table: str) -> str:
    return (
        parquet_table_identifier(table)
        if "/" in table or table.endswith(".parquet")
        else table
    )
