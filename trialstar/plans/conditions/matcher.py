"""A fuzzy matcher, trained on the curated mapping, that proposes targets for unmapped spellings.

Names are compared by the character 5-grams of their words, so word order does not matter and a typo
affects only a few n-grams. Each target has *aliases*: its own name, its initials, and any curated
keys dissimilar to it, which is how synonyms and abbreviations are learned. A logistic regression
model, fitted on the curated pairs, then scores each spelling-alias pair on its similarity features.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from trialstar.functions.aggregates import top_by
from trialstar.functions.lists import CONDITIONS
from trialstar.functions.numeric import logistic
from trialstar.functions.text import normalize_words
from trialstar.operators.checkpoints import Measured, checkpoint, measure
from trialstar.operators.lookup import lookup
from trialstar.operators.regression import fit_logistic
from trialstar.operators.reshape import compute_once, explode_entries, union_all
from trialstar.plans.conditions.mapping import SPELLING, TARGET, chosen_targets
from trialstar.session import get_shuffle_partitions

# The first pass compares a spelling with aliases whose weighted coverage can reach this threshold.
CLOSE_COVERAGE = 0.5

# Keys whose length is a multiple of this value are held out of training for evaluation.
HOLD_OUT_EVERY = 5

# Matches the overlapping 5-grams of a space-padded word, or the whole word if it is too short.
_NGRAM_PATTERN = r"(?=(.\S{3}.| \S{1,2} ))"

# Similarity features between a spelling's ``text`` and an ``alias``, each in the range [0, 1].
_FEATURES = {
    "alias_covered": "{covered}",
    "spelling_covered": "least({covered} * alias_length / text_length, 1)",
    "nearly_same_letters": "if({edits} BETWEEN 0 AND 2, 1 - {edits} / 3, 0)",
}

# The intercept and feature weights that training starts from and is regularized towards.
_PRIOR_WEIGHTS = (-7.0, 7.0, 3.0, 2.0)

_SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Matcher:
    """A matching model: aliases with weighted n-grams, their inverted index and model weights."""

    aliases: Measured
    index: Measured
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    @classmethod
    def train(cls, examples: DataFrame, targets: DataFrame) -> "Matcher":
        """Train a matcher on ``examples`` (one target per spelling) to choose among ``targets``."""
        aliases = _with_ngram_weights(
            _with_lengths(_aliases(examples, targets), "alias")
        )
        untrained = cls(aliases, _index(aliases.frame))
        labelled = _with_text(examples.withColumnRenamed(TARGET, "truth"))
        training_pairs = untrained._compare(labelled, col("is_close")).select(
            sequence(lit(1), lit(len(_FEATURES))).alias("indices"),
            array(*_features()).alias("values"),
            lit(1).alias("n"),
            (col(TARGET) == col("truth")).cast("int").alias("positives"),
        )
        weights = fit_logistic(training_pairs, len(_FEATURES), prior=_PRIOR_WEIGHTS)
        return replace(untrained, weights=(*weights.tolist(),))

    def propose(self, spellings: DataFrame) -> DataFrame:
        """Add the best ``proposed_name`` and its ``score`` to rows with distinct spellings.

        A first pass over the close aliases gives a lower bound on the best score. Other aliases are
        pruned unless their upper bound reaches it, so the result matches an exhaustive comparison.
        Ties go to the smallest target, including when no n-grams are shared and all scores are 0.
        """
        is_close = col("is_close")
        queries = _with_text(spellings)
        first_pass = checkpoint(
            self._best(self._compare(queries, is_close), queries.columns)
        )
        can_reach_best = self._highest_score() + 10**-_SCORE_DECIMALS >= col("score")
        second_pass = self._best(
            self._compare(first_pass, ~is_close & can_reach_best), queries.columns
        )
        best_matches = _best_target(
            union_all([first_pass, second_pass]), spellings.columns
        )
        return best_matches.withColumnRenamed(TARGET, "proposed_name")

    def _compare(self, spellings: DataFrame, predicate: Column) -> DataFrame:
        """Compare each spelling with the aliases found via index entries matching ``predicate``."""
        # A few spellings fan out to many pairs. Repartition first to avoid shuffling the pairs.
        repartitioned = spellings.repartition(
            get_shuffle_partitions(spellings.sparkSession), SPELLING
        )
        probes = repartitioned.withColumn(
            "piece", explode(array_append(_ngrams("text"), ""))
        )
        index_hits = lookup(probes, self.index, "piece", "inner").where(predicate)
        candidates = (
            index_hits.select(*spellings.columns, "alias")
            .drop(TARGET, "score")
            .distinct()
        )
        return compute_once(
            lookup(candidates, self.aliases, "alias"),
            covered=expr(
                "aggregate(pieces, 0D, (sum, p) -> if(contains(text, p.piece), sum + p.share, sum))"
            ),
            edits=expr("levenshtein(replace(text, ' '), replace(alias, ' '), 2)"),
        )

    def _best(self, candidates: DataFrame, group_cols: list[str]) -> DataFrame:
        probability = F.round(
            _match_probability(self.weights, _features()), _SCORE_DECIMALS
        )
        score = when(col("covered") > 0, probability).otherwise(0.0)
        return _best_target(candidates.withColumn("score", score), group_cols)

    def _highest_score(self) -> Column:
        """Return an upper bound on an alias's score if the entry's n-gram is the rarest shared."""
        intercept, *coefficients = self.weights
        clipped_weights = [intercept, *(max(coef, 0.0) for coef in coefficients)]
        return _match_probability(
            clipped_weights,
            _features(covered="reach", edits="abs(text_letters - alias_letters)"),
        )


def propose_names(trials: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Propose targets for spellings missing from the mapping, and for its held-out keys."""
    examples = checkpoint(chosen_targets(condition_map))
    is_held_out = length(SPELLING) % HOLD_OUT_EVERY == 0
    matcher = Matcher.train(examples.where(~is_held_out), examples.select(TARGET))

    known_names = examples.select(
        explode(array(SPELLING, TARGET)).alias(SPELLING)
    ).distinct()
    spellings = explode_entries(trials, CONDITIONS, SPELLING).select(SPELLING)
    queries = union_all(
        [
            lookup(spellings, known_names, SPELLING, "left_anti").withColumn(
                "is_held_out", lit(False)
            ),
            examples.where(is_held_out).select(
                SPELLING, lit(True).alias("is_held_out")
            ),
        ]
    )
    return matcher.propose(queries.distinct())


def held_out_accuracy(proposals: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Return one row with the number of held-out keys and the fraction matched correctly."""
    held_out = lookup(
        proposals.where("is_held_out"), chosen_targets(condition_map), SPELLING
    )
    return held_out.agg(
        count("*").alias("n_held_out"),
        avg((col("proposed_name") == col(TARGET)).cast("int")).alias("share_matched"),
    )


def _features(covered: str = "covered", edits: str = "edits") -> list[Column]:
    return [
        expr(template.format(covered=covered, edits=edits))
        for template in _FEATURES.values()
    ]


def _match_probability(weights: Sequence[float], features: Iterable[Column]) -> Column:
    intercept, *coefficients = weights
    log_odds = sum(
        (coef * feature for coef, feature in zip(coefficients, features)),
        lit(intercept),
    )
    # Initials are often ambiguous, so split the probability across the targets they match.
    return logistic(log_odds) / col("n_meanings")


def _best_target(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    agg_exprs = top_by(TARGET, "score").alias(TARGET), F.max("score").alias("score")
    return scored.groupBy(*group_cols).agg(*agg_exprs)


def _with_text(spellings: DataFrame) -> DataFrame:
    return _with_lengths(
        compute_once(spellings, text=_pad_words(normalize_words(SPELLING))), "text"
    )


def _with_lengths(df: DataFrame, name: str) -> DataFrame:
    """Precompute the length of ``name``, with and without spaces, to avoid doing so per pair."""
    n_letters = length(F.replace(name, lit(" ")))
    return df.withColumns(
        {f"{name}_length": length(name), f"{name}_letters": n_letters}
    )


def _pad_words(words: Column) -> Column:
    """Join the words with single spaces and add a leading and a trailing space."""
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _ngrams(padded_text: Column | str) -> Column:
    return regexp_extract_all(padded_text, lit(_NGRAM_PATTERN), 1)


def _aliases(examples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per ``alias``, with its most likely target and its ``n_meanings``."""
    target_names = compute_once(targets, target_words=normalize_words(TARGET))
    initials = expr(
        "array(array_join(transform(target_words, word -> left(word, 1)), ''))"
    )
    pairs = compute_once(
        examples, words=normalize_words(SPELLING), target_words=normalize_words(TARGET)
    )
    key_ngrams, target_ngrams = (
        _ngrams(_pad_words(col(name))) for name in ("words", "target_words")
    )
    is_dissimilar = size(
        array_intersect(key_ngrams, target_ngrams)
    ) < CLOSE_COVERAGE * size(target_ngrams)

    # Alias sources in priority order: the target's own name, curated keys, then initials.
    alias_sources = (
        target_names.withColumn("words", col("target_words")),
        pairs.where(is_dissimilar),
        target_names.where(size("target_words") > 1).withColumn("words", initials),
    )
    return (
        union_all(
            df.withColumn("rank", lit(rank)) for rank, df in enumerate(alias_sources)
        )
        .groupBy(_pad_words(col("words")).alias("alias"), "rank")
        .agg(
            F.min(TARGET).alias(TARGET),
            count_distinct("target_words").alias("n_meanings"),
        )
        .groupBy("alias")
        .agg(min_by(struct(TARGET, "n_meanings"), "rank").alias("meaning"))
        .select("alias", "meaning.*")
    )


def _with_ngram_weights(aliases: DataFrame) -> Measured:
    """Add each alias's n-grams as ``pieces``, with normalized weight (``share``) and ``reach``.

    An n-gram's weight decreases with the number of aliases containing it. Its reach is the
    cumulative share of itself and all more frequent n-grams, which is an upper bound on the
    coverage of a spelling that shares no rarer n-gram.
    """
    distinct_ngrams = array_distinct(_ngrams("alias"))
    alias_ngrams = checkpoint(
        aliases.withColumn("piece", explode_outer(distinct_ngrams))
    )
    ngram_weights = alias_ngrams.groupBy("piece").agg(
        (1 / sqrt(count("*"))).alias("weight")
    )
    alias_window = Window.partitionBy("alias")
    return measure(
        lookup(alias_ngrams, ngram_weights, "piece")
        .withColumn("share", col("weight") / F.sum("weight").over(alias_window))
        .withColumn(
            "reach", F.sum("share").over(alias_window.orderBy("weight", "piece"))
        )
        .groupBy(*aliases.columns)
        .agg(
            sort_array(collect_list(struct("piece", "share", "reach"))).alias("pieces")
        )
    )


def _index(aliases: DataFrame) -> Measured:
    """Build an inverted index from n-grams to aliases.

    The empty n-gram, which every spelling probes, points to a fallback target. Each n-gram is also
    marked as close for the alias in which it has the largest share, so that a spelling made up only
    of common words still gets a useful lower bound in the first pass.
    """
    fallback_alias = aliases.orderBy(TARGET, "alias").limit(1)
    alias_cols = aliases.drop(TARGET, "pieces").columns
    entries = aliases.select(*alias_cols, inline("pieces"))
    entries = entries.union(
        fallback_alias.select(*alias_cols, *map(lit, ("", 1.0, 1.0)))
    )
    is_top_alias = (
        row_number().over(Window.partitionBy("piece").orderBy(desc("share"), "alias"))
        == 1
    )
    return measure(
        entries.withColumn("is_close", is_top_alias | (col("reach") >= CLOSE_COVERAGE))
    )
