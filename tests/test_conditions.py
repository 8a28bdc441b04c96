"""Test non-SQL condition curation against brute-force references and held-out names."""

import itertools
import math
import random
from collections import Counter

from tests import brute_force
from tests.builders import frame, make_trial
from tests.compare import assert_same_rows, fetch_sql_rows
from trialstar.jobs import learning
from trialstar.plans.conditions import areas, curation, matcher
from trialstar.queries import render_duckdb_sql
from trialstar.sources.mapping_csv import read_mapping
from trialstar.sources.tables import read_table, read_tables

NAMES = ["Marsh Fever Type 2", "Marsh Fever Type 3", "Gout"]
NAMES += ["Жар Болотный", "\U0001d6fd Cell Tumor"]


def make_trials_with_conditions(spark, spellings):
    return frame(
        spark,
        "raw_trials",
        [make_trial(None, conditions=f" {name}|") for name in spellings],
    )


def generate_misspellings(seed, count):
    """Yield synthetic variants of ``NAMES``, each with up to three random character edits."""
    rng = random.Random(seed)
    for name in rng.choices(NAMES, k=count):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(name) + 1)
            replacement = rng.choice(["", "a", "é", "-", "\U0001d6fd"])
            name = name[:i] + replacement + name[i + rng.randrange(2) :]
        yield rng.choice([name, name.upper()]).strip()


def test_nearest_targets_match_brute_force(either_spark):
    spellings = [*generate_misspellings(1, 400), "goat", "gaut"]
    mapping = [(None, name) for name in [*NAMES, "GOUT", ""]] + [
        ("goat", "Gout"),
        ("gaut", None),
    ]
    targets = {target for _, target in mapping if target is not None}
    expected = []
    for spelling in set(spellings) - targets - {"goat"}:
        scored = sorted(
            (brute_force.levenshtein(spelling.lower(), t.lower()), t) for t in targets
        )
        distance, nearest = scored[0]
        if distance <= 2:
            expected.append(
                (spelling, nearest, distance, [d for d, _ in scored].count(distance))
            )
    actual = curation.nearest_targets(
        make_trials_with_conditions(either_spark, spellings),
        frame(either_spark, "condition_map", mapping * 2),
    )
    assert_same_rows(actual, expected)


def test_variant_clusters_match_brute_force(either_spark):
    extra = [
        "---",
        "+++",
        "MF2",
        "Ague",
        "Alone",
        "abcdefghi",
        "abcdefghij",
        "abcdefghijk",
        *NAMES,
    ]
    name_counts = Counter([*generate_misspellings(2, 300), *extra])
    mapping = [("MF2", NAMES[0]), ("MF2", "Ague"), ("+++", "Gout"), (None, "Gout")]
    mapping += [("Alone", "Unused"), ("Unused", "Gout")]

    def are_linked(a, b):
        keys = ["".join(filter(str.isalnum, name.lower())) for name in (a, b)]
        is_typo = min(map(len, keys)) >= 10 and brute_force.levenshtein(*keys) == 1
        is_curated = (a, b) in mapping or (b, a) in mapping
        return a == b or keys[0] == keys[1] != "" or is_typo or is_curated

    pairs = itertools.combinations_with_replacement(name_counts, 2)
    expected = [
        (
            name,
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for cluster in brute_force.components(
            pair for pair in pairs if are_linked(*pair)
        )
        for name in cluster
    ]
    actual = curation.variant_clusters(
        make_trials_with_conditions(either_spark, name_counts.elements()),
        frame(either_spark, "condition_map", mapping),
    )
    assert_same_rows(actual, expected)


def test_suggestions_are_written_in_mapping_format(spark, awkward_dir, tmp_path):
    raw = read_table(spark, awkward_dir, "raw_trials")
    proposals = learning.suggest_mapping(raw, str(tmp_path))
    written = read_mapping(spark, f"{tmp_path}/proposed_mapping_csv")
    assert ("Marsh Fever\t", "Marsh Fever") in written.collect()
    assert_same_rows(written, proposals.select(*written.columns).collect())


def test_matcher_predicts_held_out_keys_and_scores_unknown_names_low(
    spark, sample_dir, tmp_path
):
    raw, condition_map = read_tables(spark, sample_dir, "raw_trials", "condition_map")
    proposals = learning.match_conditions(raw, condition_map, str(tmp_path)).toPandas()

    labels = dict(fetch_sql_rows(sample_dir, render_duckdb_sql("chosen_targets")))
    in_use = dict(
        fetch_sql_rows(sample_dir, render_duckdb_sql("int_condition_normalized"))
    )
    expected = [(key, True) for key in labels if len(key) % 5 == 0]
    expected += [
        (name, False) for name in in_use.keys() - labels.keys() - set(labels.values())
    ]
    assert_same_rows(zip(proposals.condition_name_raw, proposals.is_held_out), expected)
    assert set(proposals.proposed_name) <= set(labels.values())
    assert proposals.score.between(0, 1).all()

    held_out = proposals[proposals.is_held_out]
    accuracy = (
        held_out.condition_name_raw.map(labels) == held_out.proposed_name
    ).mean()
    assert accuracy > 0.95
    assert (
        held_out.score.median()
        > 0.8
        > 0.2
        > proposals[~proposals.is_held_out].score.median()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/matcher_quality"), [(len(held_out), accuracy)]
    )


def test_matcher_handles_word_order_acronyms_and_learned_synonyms(either_spark):
    targets = ["Marsh Fever Type 2", "Marsh Fever Type 3", "Non-Small Cell Pox", "Gout"]
    # "Bright Toe" has ten characters, so it is held out and must not leak into training.
    mapping = [("Podagra", "Gout"), ("Bright Toe", "Gout")]
    mapping += [(f"{name}.", name) for name in targets]
    expected = {
        "Type 3 Fever, Marsh": "Marsh Fever Type 3",
        "MARSH FÉVERS (type 2)": "Marsh Fever Type 2",
        "NSCP": "Non-Small Cell Pox",
        "Nonsmall Cell Pox": "Non-Small Cell Pox",
        "Acute podagra": "Gout",
    }
    proposals = matcher.propose_names(
        make_trials_with_conditions(
            either_spark, [*expected, "???", "Gout", "Podagra"]
        ),
        frame(either_spark, "condition_map", mapping),
    )
    actual = {row.condition_name_raw: row for row in proposals.collect()}
    assert actual.keys() == {*expected, "???", "Bright Toe", "Gout."}
    assert {name: actual[name].proposed_name for name in expected} == expected
    assert min(actual[name].score for name in expected) > 0.3
    assert actual["Bright Toe"].score == actual["???"].score == 0
    assert actual["???"].proposed_name in targets


def test_matcher_proposals_match_brute_force(spark):
    rng = random.Random(4)
    words = [
        ["Acute", "Chronic"],
        ["Dralskaic", "Draluskaic", "Morvilal", "Tek"],
        ["Tremor", "Pox"],
    ]
    targets = [" ".join(parts) for parts in itertools.product(*words)]
    examples = frame(spark, "condition_map", [(name[1:], name) for name in targets])
    model = matcher.Matcher.train(
        examples, examples.select("condition_name_normalized")
    )
    assert model.weights != matcher.Matcher(model.aliases, model.index).weights
    aliases = model.aliases.frame.collect()

    def score(spelling, alias):
        text = f" {' '.join(spelling.lower().split())} "
        coverage = sum(ngram.share for ngram in alias.pieces if ngram.piece in text)
        edits = brute_force.levenshtein(
            text.replace(" ", ""), alias.alias.replace(" ", "")
        )
        features = (
            1,
            coverage,
            min(coverage * len(alias.alias) / len(text), 1),
            max(1 - edits / 3, 0),
        )
        probability = (
            1
            / (1 + math.exp(-math.sumprod(model.weights, features)))
            / alias.n_meanings
        )
        return round(probability, 6) if coverage else 0.0

    spellings = {
        "".join(c for c in name if rng.random() < keep_probability)
        for name in targets
        for keep_probability in (0.6, 0.8, 0.9)
    }
    best = {
        s: min((-score(s, a), a.condition_name_normalized) for a in aliases)
        for s in spellings
    }
    assert_same_rows(
        model.propose(frame(spark, "condition_name_raw string", zip(spellings))),
        [(spelling, name, -cost) for spelling, (cost, name) in best.items()],
    )


def test_assign_areas_recovers_synthetic_clusters_despite_shared_keyword(spark):
    rng = random.Random(3)
    records = []
    for i in range(900):
        area = "ABC"[i % 3]
        keywords = [
            f"{area}{k}" for k in rng.choices(range(8), weights=range(8, 0, -1), k=2)
        ]
        records.append(
            make_trial(
                f"T{i}",
                conditions=f"{area} Pox {rng.randrange(10)}|Healthy",
                keywords="|".join([*keywords, "safety"]),
                overall_status="TERMINATED" if area == "A" else "COMPLETED",
            )
        )
    records += [records[0], make_trial("U1", conditions="B Companion|B Pox 1")]
    records += [
        make_trial("U2", conditions="Loner"),
        make_trial("U3", conditions="Odd", keywords="one|off"),
    ]
    records += [make_trial("U4", conditions="C Rare", keywords="rare|rare|seldom|c0")]
    raw = frame(spark, "raw_trials", records)
    mentions = areas.condition_mentions(raw, frame(spark, "condition_map", []))
    assigned = areas.assign_areas(mentions)

    members = assigned.collect()
    assert len(members) == 34
    assert all(
        row.area[0] == row[0][0].lower() for row in members if row.evidence != "none"
    )
    assert_same_rows(
        assigned.where("evidence != 'keywords'").drop("area"),
        [("B Companion", "trials"), ("Loner", "none")],
    )
    assert_same_rows(
        areas.area_outcomes(mentions, assigned).select(
            "n_conditions", "n_trials", "a_pct"
        ),
        [(10, 300, 100.0), (11, 301, 0.0), (11, 301, 0.0), (1, 1, 0.0), (1, 1, 0.0)],
    )
