"""Test CSV I/O, schema names and session helpers. Truncated and malformed inputs are synthetic."""

import json
import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import frame, page, make_trial
from tests.compare import assert_same_rows
from trialstar.schemas import RAW_COLUMNS, RAW_TYPES
from trialstar.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    make_scratch_path,
    ensure_checkpoint_dir,
)
from trialstar.sources import raw_csv
from trialstar.sources.catalog import Schema
from trialstar.sources.mapping_csv import read_mapping, write_mapping_csv

CHARACTERS = [
    '"',
    '"',
    ",",
    "\\",
    " ",
    "\t",
    "a",
    "é",
    "\U0001d6fd",
    "#",
    "'",
    "\0",
    "NULL",
]


def reference_parse_line(line):
    """Parse a CSV line into typed values, or return None if it is invalid."""
    fields = re.findall(r'("(?:[^"]|"")*"|[^",]*),', f"{line},")
    if len(fields) != len(RAW_TYPES) or ",".join(fields) != line:
        return None
    texts = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    try:
        return tuple(map(convert_by_hand, texts, RAW_TYPES.values()))
    except ValueError:
        return None


def convert_by_hand(text, kind):
    if not text or kind == "string":
        return text or None
    if kind == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if kind == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if (
        kind == "bigint"
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    raise ValueError(text)


def parse_valid_lines(lines):
    return [
        (i, *values)
        for i, line in lines
        if line and (values := reference_parse_line(line))
    ]


def random_line(rng):
    samples_by_type = {
        "bigint": ["12", "-3", "", str(2**63 - 1)] * 9
        + [str(2**63), "1.0", " 1", "1e3", "x", "٣"],
        "date": ["2020-02-29", ""] * 15
        + ["2021-02-29", "2020-02", "2020-2-3", "2020-02-03 "],
        "boolean": ["True", "FALSE", ""] * 10 + ["t", "yes", "1", " true"],
    }
    fields = []
    for kind in RAW_TYPES.values():
        free_text = "".join(rng.choices([*CHARACTERS, "\r", "\n"], k=rng.randrange(5)))
        text = rng.choice(samples_by_type.get(kind, [free_text]))
        is_quoted = '"' in text or "," in text or rng.random() < 0.5
        fields.append('"' + text.replace('"', '""') + '"' if is_quoted else text)
    line = ",".join(fields)
    offset = rng.randrange(len(line))
    corrupted = [
        line[:offset],
        line + line,
        f"{line},",
        f'{line[:offset]}"{line[offset:]}',
    ]
    return rng.choice([line] * 8 + corrupted)


def test_parse_lines_matches_reference_parser(spark):
    rng = random.Random(1)
    skipped = [None, "", raw_csv.HEADER]
    lines = list(enumerate([*skipped, " "] + [random_line(rng) for _ in range(1500)]))
    parsed = raw_csv.parse_lines(
        frame(spark, "line_id bigint, line_text string", lines)
    )
    valid = parse_valid_lines(lines)
    assert 300 < len(valid) < 1200
    assert_same_rows(parsed.where("is_good").select("line_id", *RAW_COLUMNS), valid)
    valid_ids = {row[0] for row in valid}
    invalid = [
        (i, line) for i, line in lines if i not in valid_ids and line not in skipped
    ]
    assert_same_rows(
        parsed.where("NOT is_good").select("line_id", "line_text"), invalid
    )


def test_written_csv_has_one_header_per_file_and_round_trips(spark, tmp_path):
    rng = random.Random(2)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(1, 6))) for _ in range(200)]
    records = [
        make_trial(text, disposition_events=text, is_fda_regulated_drug=True)
        for text in texts
    ]
    records += [
        dict.fromkeys(RAW_COLUMNS),
        make_trial(brief_summary='long "text", ' * 20_000),
    ]
    path = raw_csv.write_csv(
        frame(spark, "raw_trials", records).repartition(3), str(tmp_path)
    )

    files = [
        file.read_text(encoding="utf-8").split("\n")
        for file in Path(path).glob("*.csv")
    ]
    assert [lines[0] for lines in files] == [raw_csv.HEADER] * 3
    assert sum(len(lines) - 2 for lines in files) == len(records)
    loaded = raw_csv.parse_lines(raw_csv.read_lines(spark, path)).select(*RAW_COLUMNS)
    assert_same_rows(loaded, [record.values() for record in records])


def test_line_with_nul_preserves_unicode_noncharacters(spark):
    record = make_trial(
        brief_title="\x00\ufdd0", official_title="\ufdd0\ufdd1 \ufdd0\ufdd2\x00\ufdd1"
    )
    lines = raw_csv.format_lines(frame(spark, "raw_trials", [record]))
    assert_same_rows(raw_csv.parse_lines(lines).select(*RAW_COLUMNS), [record.values()])


def test_mapping_round_trips_through_csv(spark, tmp_path):
    pairs = [
        (" Pox\t", 'Pox, "Small"'),
        ("Back\\", "Two\nLines"),
        ("#1", None),
        (None, "É"),
    ]
    path = write_mapping_csv(
        frame(spark, "condition_map", pairs), str(tmp_path), "mapping_csv"
    )
    assert_same_rows(read_mapping(spark, path), pairs)


def test_read_mapping_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "map.csv").write_text(
        "condition_name_normalized,condition_name_raw\nA,a\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_mapping(spark, str(tmp_path / "map.csv")).collect()


def test_schema_create_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="schema name"):
        Schema.create(spark, "raw` CASCADE", str(tmp_path))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert make_scratch_path(spark, "label").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_failure_without_cancelling_other_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
