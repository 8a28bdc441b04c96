"""Exact edit-distance matching using equi-joins instead of an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    levenshtein,
    when,
    xxhash64,
)

from trialstar.operators.lookup import lookup

# Deletes the character at the 1-based position ``gap``. A gap of 0 leaves the text unchanged.
_DELETE_CHAR_SQL = "concat(left(text, gap - 1), substring(text, gap + 1))"


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Build edges connecting all strings that differ by one insertion, deletion or substitution.

    Strings that differ at a single position share a deletion variant. Each is linked to the
    smallest string in its group rather than to all the others, which gives the same connectivity
    with one edge per string. The number of strings sharing a variant is bounded by string length
    and alphabet size, not by data volume.

    Args:
        texts: Distinct values in the column ``text``. This DataFrame is scanned twice.

    Returns:
        An edge list with the string columns ``a`` and ``b``.
    """
    # Few deletion variants are shared. Finding them by hash keeps the rows of the large shuffle
    # small; a collision only adds a false positive, which the exact comparison below removes.
    hashed_variants = texts.selectExpr(
        "text", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "xxhash64(text) AS text_hash",
        "gap",
        f"xxhash64({_DELETE_CHAR_SQL}) AS form_hash",
    )
    shared_variants = (
        hashed_variants.withColumn(
            "holders", count("*").over(Window.partitionBy("form_hash"))
        )
        .where("holders > 1")
        .select("text_hash", "gap")
    )
    candidates = lookup(
        texts.withColumn("text_hash", xxhash64("text")),
        shared_variants,
        "text_hash",
        "inner",
    )

    unmodified_text = when(col("gap") == 0, col("text"))
    deletion_match = F.max(unmodified_text).over(Window.partitionBy("form"))
    substitution_match = F.min("text").over(Window.partitionBy("form", "gap"))
    return (
        candidates.withColumn("form", expr(_DELETE_CHAR_SQL))
        .select(
            col("text").alias("a"),
            coalesce(deletion_match, substitution_match).alias("b"),
        )
        .where("a != b")
    )


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return all probe-target pairs with a Levenshtein distance of at most ``max_distance``.

    Each target is split into ``max_distance + 1`` segments. At least one segment appears unchanged
    in a matching probe, near its original position, so each probe only needs to look up a fixed
    number of substrings (Pass-Join: Li, Deng, Wang and Feng, 2011). There are no false negatives.

    Args:
        probes: Distinct rows with the string column ``probe``.
        targets: Distinct rows with the string column ``target``.

    Returns:
        The columns of both inputs, plus ``distance`` in code points.
    """
    start_sql = f"(segment * target_length) div {max_distance + 1}"
    length_sql = f"((segment + 1) * target_length) div {max_distance + 1} - {start_sql}"
    target_segments = targets.selectExpr(
        "*",
        "length(target) AS target_length",
        f"explode(sequence(0, {max_distance})) AS segment",
    ).selectExpr(
        *targets.columns,
        f"xxhash64(target_length, segment, substring(target, {start_sql} + 1, {length_sql})) AS signature",
    )

    # Some unchanged segment has at most as many edits as segments before it, and likewise after it.
    alignments_sql = ", ".join(
        f"named_struct('growth', {length_diff}, 'segment', {segment}, 'shift', {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    )
    substring_sql = f"substring(probe, {start_sql} + shift + 1, {length_sql})"
    probe_substrings = (
        probes.selectExpr("*", f"inline(array({alignments_sql}))")
        .withColumn("target_length", length("probe") - col("growth"))
        .where(f"target_length >= 0 AND {start_sql} + shift >= 0")
        .selectExpr(
            *probes.columns,
            f"xxhash64(target_length, segment, {substring_sql}) AS signature",
        )
    )
    return (
        lookup(probe_substrings, target_segments, "signature", "inner")
        .drop("signature")
        .withColumn("distance", levenshtein("probe", "target", max_distance))
        .where("distance >= 0")
        .distinct()
    )
