"""Test URL rules on hand-written cases and the model on unseen hosts. All URLs are synthetic."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns
from trialstar.llm.recipe import URL_RULES
from trialstar.llm.urls import apply_rules, fit_url_model, classify_urls

LABELLED_URL_SCHEMA = "url string, verdict string"
RULE_CASES = [
    (
        "https://Shop.EXAMPLE.com/en/a?b#c",
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("://net/fr/http://a.com/", "net", "/fr/http://a.com/", "net/fr/", "block"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://É.net:80/es/\n#", "É.net:80", "/es/\n", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_urls(seeds):
    for seed in seeds:
        rng = random.Random(seed)
        name = generate_text(seed, 2).replace(" ", "")
        is_spam = seed % 3 == 0
        keyword = rng.choice(
            ["casino", "freepills", "jackpot"]
            if is_spam
            else ["news", "library", "docs"]
        )
        url = rng.choice(
            [
                f"https://{name}-{keyword}.test/{seed}",
                f"https://{name}.test/{keyword}/{seed}",
            ]
        )
        yield url, "block" if is_spam else "allow"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(range(400)),
        (None, "allow"),
        ("https://a.test/", None),
    ]
    return fit_url_model(
        add_conflicting_columns(
            table(spark, LABELLED_URL_SCHEMA, rows * 2), "features label"
        ),
        max_examples=300,
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    long_path = "/é" * 100_000
    rows = [
        *RULE_CASES,
        RULE_CASES[0],
        (f"http://a.test{long_path}", "a.test", long_path, None, None),
    ]
    pages_df = add_conflicting_columns(
        table(spark, "url string", [row[:1] for row in rows]), "host rule verdict"
    )
    columns = ["url", "host", "path", "rule", "verdict"]
    assert_same_rows(apply_rules(pages_df, URL_RULES).select(columns), rows)
    for threshold, model_verdict in ((0.0, "block"), (1.0, "allow")):
        classified_df = classify_urls(pages_df, URL_RULES, model, threshold).select(
            columns
        )
        assert_same_rows(
            classified_df, [(*row, verdict or model_verdict) for *row, verdict in rows]
        )


def test_model_classifies_unseen_hosts_without_python_udf_or_shuffle(
    spark, model, capsys
):
    held_out = list(generate_labelled_urls(range(1000, 1300)))
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, held_out), {}, model
    ).select("url", "verdict")
    assert len(set(held_out) & set(classified_df.collect())) > 0.97 * len(held_out)
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_empty_inputs_and_rejects_invalid_rule_verdict(spark):
    empty_df = table(spark, LABELLED_URL_SCHEMA, [])
    untrained_model = fit_url_model(empty_df)
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, generate_labelled_urls([0])),
        {},
        untrained_model,
    )
    assert_same_rows(
        classified_df.select("verdict", "block_probability"), [("allow", 0.5)]
    )
    assert classify_urls(empty_df, URL_RULES, untrained_model).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        apply_rules(empty_df, {"test/": "maybe"})
