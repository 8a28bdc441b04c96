"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, var_pop, xxhash64

from tests.builders import frame
from trialstar import DateRange, Support
from trialstar.functions import lists, numeric, text
from trialstar.functions.dates import parse_partial_date
from trialstar.functions.outcomes import percent
from trialstar.functions.trials import enrollment_band, is_medical_condition
from trialstar.operators.reshape import explode_entries
from trialstar.settings import DEFAULTS


def check(spark, schema, expression, cases):
    """Assert that ``expression`` maps each key of ``cases``, typed by ``schema``, to its value."""
    df = frame(spark, schema, [(value,) for value in cases])
    assert dict(df.select("*", expression).collect()) == cases


def test_parse_partial_date_accepts_only_valid_dates_in_window(spark):
    rejected = [
        "2009-12-31",
        "2009-12",
        "2025-01",
        "2010-2",
        "2010",
        "2010-13",
        "2010-02-30",
        "",
    ]
    rejected += [
        "2010/01/05",
        " 2010-01-05",
        "2010-01-05\n",
        "2010-01-05T00:00",
        "abcd-ef",
        None,
    ]
    accepted = {
        "2010-01-01": date(2010, 1, 1),
        "2010-01": date(2010, 1, 1),
        "2012-02-29": date(2012, 2, 29),
        "2024-12": date(2024, 12, 1),
        "2024-12-31": date(2024, 12, 31),
    }
    check(
        spark,
        "d string",
        parse_partial_date("d", DEFAULTS.window),
        accepted | dict.fromkeys(rejected),
    )


def test_parse_partial_date_defaults_to_first_day_of_month(spark):
    window = DateRange(date(2015, 3, 2), date(2015, 4, 1))
    cases = {"2015-03": None, "2015-04": date(2015, 4, 1), "2015-04-02": None}
    check(spark, "d string", parse_partial_date("d", window), cases)
    check(spark, "d string", parse_partial_date("d"), {"1899-07": date(1899, 7, 1)})


def test_trimming_removes_unicode_spaces_but_not_tabs(spark):
    cases = {
        " a b ": "a b",
        f"{text.SPACE_CHARS}é{text.SPACE_CHARS}": "é",
        " \ta\n ": "\ta\n",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        "à": "à",
        "\xa0": "",
        None: None,
    }
    assert len(text.SPACE_CHARS) == 17
    check(spark, "t string", text.trim_spaces("t"), cases)


def test_match_key_keeps_accents_and_normalize_words_strips_them(spark):
    keys = {"Typé-2, POX": "typé2pox", "--": "", "Ж 症": "ж症"}
    check(spark, "t string", text.match_key("t"), keys)
    check(
        spark,
        "t string",
        text.normalize_words("t"),
        {"TypÉ-2, POX": ["type", "2", "pox"], "--": []},
    )


def test_lookup_label_returns_unknown_codes_unchanged(spark):
    check(
        spark,
        "c string",
        text.lookup_label("c", {"A": "a"}),
        {"A": "a", "A ": "A ", None: None},
    )


def test_enrollment_band_bounds_are_inclusive(spark):
    cases = {
        -1: "<50",
        49: "<50",
        50: "50-99",
        99: "50-99",
        100: "100-199",
        199: "100-199",
    }
    cases |= {
        200: "200-499",
        499: "200-499",
        500: "500-999",
        999: "500-999",
        1000: "1000+",
    }
    check(spark, "enrollment_count bigint", enrollment_band(), cases | {None: None})


def test_healthy_filter_matches_substrings_case_insensitively(spark):
    cases = {"HEALTHY": False, "Unhealthy\nSleep": False, "Health": True}
    check(spark, "name string", is_medical_condition("name"), cases)


def test_percent_rounds_half_up(spark):
    pairs = [
        (part, total) for total in (0, 16, 80, 400, 2000) for part in range(total + 1)
    ]
    df = frame(spark, "part bigint, whole bigint", pairs)
    for part, total, result in df.select("*", percent("part", "whole")).collect():
        assert result == ((2000 * part + total) // (2 * total) / 10 if total else None)


def test_parse_string_array_matches_strict_json_parser(spark):
    rng = random.Random(1)
    elements = [
        "a",
        "",
        ",",
        ", ",
        '"',
        '", "',
        "\\",
        "]",
        "[",
        "é\U0001d6fd",
        "\t",
        None,
    ]
    texts = {
        '["A"]],"x":[1',
        '["A"]],"closed":true}',
        '1],"content":[["A"]',
        '["A"],["B"]',
    }
    for _ in range(1500):
        separators = rng.choice([(",", ":"), (", ", ": "), (" ,", ":")])
        items = rng.choices(elements, k=rng.randrange(4))
        serialized = json.dumps(items, ensure_ascii=False, separators=separators)
        truncated = serialized[: rng.randrange(len(serialized))]
        texts |= {serialized, truncated, serialized + rng.choice(["]", " ", ",1", "x"])}

    def parse_json(source):
        try:
            return json.loads(source)
        except ValueError:
            return None

    check(
        spark,
        "t string",
        lists.parse_string_array(col("t")),
        {t: parse_json(t) for t in texts},
    )


def test_long_lists_are_not_truncated(spark):
    names = [f"Country {i}" for i in range(30_000)]
    check(
        spark,
        "countries string",
        lists.COUNTRIES.elements(),
        {json.dumps(names): names},
    )


@pytest.mark.parametrize(
    ("listed", "written", "entries"),
    [
        (lists.PHASES, "A| B ||A| ", ["A", "B", "A", ""]),
        (lists.CONDITIONS, "A| B ||A| ", ["A", "B", "A"]),
        (lists.COUNTRIES, '["A", " B ", "", null, "A", " "]', ["A", "B", "A", ""]),
    ],
)
def test_entries_keep_duplicates_and_values_are_distinct(
    spark, listed, written, entries
):
    schema = f"{listed.name} string"
    check(spark, schema, listed.entries(), {written: entries, "": [], None: []})
    check(spark, schema, listed.values(), {written: ["A", "B"], "": [], None: []})
    exploded = explode_entries(
        frame(spark, schema, [(written,), (None,)]), listed, "entry"
    )
    assert [row.entry for row in exploded.collect()] == entries


def test_log_gamma(spark):
    df = frame(spark, "x double", [(x,) for x in (1e-9, 0.3, 1, 2, 7.5, 1024.2, 3e10)])
    for x, result in df.select("x", numeric.log_gamma(col("x"))).collect():
        assert result == pytest.approx(math.lgamma(x), rel=1e-13, abs=1e-12)


@pytest.mark.parametrize("mean", [1, 3, 10_000])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    normal = spark.range(200_000).select(
        numeric.hashed_normal(xxhash64("id")).alias("z")
    )
    draw = numeric.poisson_from_normal(lit(mean), col("z"))
    sample_mean, variance, minimum = normal.agg(
        avg(draw), var_pop(draw), F.min(draw)
    ).first()
    assert (sample_mean, variance) == pytest.approx((mean, mean), rel=0.025)
    assert minimum >= 0


def test_support_threshold_is_min_of_row_count_and_percentage():
    support = Support(rows=1000, percent=1)
    assert [support.threshold(n) for n in (0, 500, 501, 10**9)] == [0, 5, 6, 1000]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(date(2020, 1, 2), date(2020, 1, 1))
