"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Uses only built-in DataFrame functions, and shuffles only sizes and ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trialstar.llm.positions import unpack_row
from trialstar.operators.checkpoints import checkpoint, staged
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import (
    SortedGroups,
    group_sum,
    number_rows,
    running_sum,
)

Weights = Mapping[str | None, float] | Sequence[float]

MAX_COPIES = 3

# Text length at which length_priority returns 0.5.
_REFERENCE_LENGTH_BYTES = 1000
_RANDOM_BITS = 52


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def length_priority(text: Column | str) -> Column:
    """Return a sampling priority between 0 and 1 that increases with text length."""
    n_bytes = zeroifnull(octet_length(text))
    return n_bytes / (n_bytes + _REFERENCE_LENGTH_BYTES)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    priority: Column,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each row needed for every ``source`` to reach its target size.

    The total budget, ``share`` times the corpus size, is allocated to sources by weight. Targets
    are capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources. For example, a source whose target is 2.4 times its size gets two guaranteed copies of
    each row. Each row then has an inclusion probability of about 0.4 for one extra copy, increasing
    with ``priority``. Rows are ranked by the ratio of random odds to inclusion odds and selected in
    rank order up to a fixed sample size, so a source misses its target by at most half of one row.

    The random draw is a hash of ``seed`` and the row, so results are deterministic. Duplicate rows
    get the same draw but may fall on different sides of the cutoff. A null source is treated as its
    own source, and null sizes and priorities as 0. A source with total size 0 gets no copies.

    Args:
        weights: A mapping from source to weight, defaulting to 0, or a list of weights assigned
            round-robin to the sorted sources, nulls last.
        size: Row size in the unit used for targets, such as :func:`word_count`. Use ``F.lit(1)``
            to count rows.
        priority: A value between 0 and 1, such as a quality score or :func:`length_priority`.

    Returns:
        All input rows with ``size``, ``source_size``, ``target``, ``inclusion`` (the probability of
        one extra copy) and ``copies``. Existing columns with these names are replaced.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("there must be weights, and none of them negative")
    draw = shiftrightunsigned(
        xxhash64(lit(seed), to_json(struct("*"))), 64 - _RANDOM_BITS
    )
    staged_df = staged(
        docs.select(
            struct("*").alias("row"),
            expr(
                "struct(source IS NULL AS is_null, nvl(source, '') AS name) AS source"
            ),
            greatest(size.cast("long"), lit(0)).alias("size"),
            least(greatest(priority.cast("double"), lit(0)), lit(1)).alias("priority"),
            ((draw + 0.5) / 2**_RANDOM_BITS).alias("draw"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    targets_df = _with_targets(
        _with_weights(_aggregate_source_sizes(staged_df), weights), share, max_copies
    )
    ranked_df = _with_ranks(lookup(staged_df, targets_df, "source"))
    with_cutoffs_df = lookup(
        ranked_df, _compute_rank_cutoffs(ranked_df), "source", skewed_like=staged_df
    )
    is_sampled = (col("inclusion") > 0) & (col("rank") <= col("last_rank"))
    copies = col("certain") + when(is_sampled, 1).otherwise(0)
    stats_cols = {
        name: col(name) for name in ("size", "source_size", "target", "inclusion")
    }
    return unpack_row(with_cutoffs_df, **stats_cols, copies=copies.cast("int"))


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each output row of :func:`mix_sources` ``copies`` times."""
    copy_col = explode(array_repeat(lit(True), col("copies")))
    return mixed_df.select(struct("*").alias("row"), copy_col).select("row.*")


def _aggregate_source_sizes(df: DataFrame) -> DataFrame:
    # Decimal sums do not depend on summation order, which keeps the ranks deterministic.
    weighted_sum = F.sum((col("priority") * col("size")).cast("decimal(28, 6)")).cast(
        "double"
    )
    mean_priority = zeroifnull(try_divide(weighted_sum, F.sum("size")))
    agg_exprs = F.sum("size").alias("source_size"), mean_priority.alias("mean_priority")
    return checkpoint(df.groupBy("source").agg(*agg_exprs))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        name = when(~col("source.is_null"), col("source.name"))
        weight_exprs = (
            when(name.eqNullSafe(source), float(w)) for source, w in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    weight = lit([*map(float, weights)])[(col("place") % len(weights)).cast("int")]
    return number_rows(sources_df, ["source"], "place", start=0).withColumn(
        "weight", weight
    )


def _with_targets(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: ``min(cap, weight * level)``, with one level for all sources.

    Sources reach their caps in ascending order of ``cap / weight``. Each source yields a candidate
    level by assuming that only the sources before it are capped. No candidate exceeds the true
    level, so the maximum is the correct one.
    """
    weight = col("weight")
    cap = col("source_size") * max_copies
    budget = share * sources_df.agg(zeroifnull(F.sum("source_size"))).first()[0]
    weighted_df = sources_df.where(weight > 0).withColumn("all", lit(0))
    sums = SortedGroups.of(weighted_df, ["all"], [cap / weight, "source"]).with_columns(
        caps_so_far=running_sum(cap),
        weight_so_far=running_sum(weight),
        all_weight=group_sum(weight),
    )
    remaining_budget = budget - (col("caps_so_far") - cap)
    uncapped_weight = col("all_weight") - col("weight_so_far") + weight
    level = (
        sums.rows()
        .agg(zeroifnull(F.max(remaining_budget / uncapped_weight)))
        .first()[0]
    )
    return sources_df.withColumn("target", least(cap, weight * level))


def _with_ranks(df: DataFrame) -> DataFrame:
    """Add guaranteed copies (``certain``), extra-copy probability (``inclusion``) and ``rank``.

    Probabilities are adjusted by the row's deviation from its source's mean priority. This keeps
    them between 0 and 1 and keeps the expected sample size equal to ``sample_size``.
    """
    rate = zeroifnull(try_divide("target", "source_size"))
    fraction = rate % 1
    adjustment = fraction * (1 - fraction) * (col("priority") - col("mean_priority"))
    draw = col("draw")
    inclusion = col("inclusion")
    odds_ratio = try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
    return df.withColumns(
        {
            "certain": floor(rate),
            "inclusion": fraction + adjustment,
            "sample_size": fraction * col("source_size"),
        }
    ).withColumn("rank", struct(odds_ratio.alias("odds_ratio"), "row_id"))


def _compute_rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Compute each source's sample cutoff, ``last_rank``, using a skew-tolerant distributed sort."""
    candidates_df = ranked_df.where("inclusion > 0").select(
        "source", "rank", "size", "sample_size"
    )
    sorted_groups = SortedGroups.of(candidates_df, ["source"], ["rank"])
    cumulative_df = sorted_groups.with_columns(so_far=running_sum(col("size"))).rows()
    in_sample = col("so_far") - col("size") / 2 <= col("sample_size")
    return (
        cumulative_df.where(in_sample)
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
