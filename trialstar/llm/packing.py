"""Pack pieces into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram
with at most ``capacity`` entries. Tasks then look up each piece's placement in that plan. The
result matches a single best-fit pass over the whole corpus, so partitioning does not reduce
packing efficiency.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from trialstar.llm.positions import assign_positions, pack_row_without, unpack_row
from trialstar.operators.checkpoints import staged
from trialstar.operators.lookup import lookup


def pack_pieces(pieces: DataFrame, capacity: int, *ties: str) -> DataFrame:
    """Assign each row, longest first, to the fullest sequence that can fit its ``length``.

    Duplicate rows are packed individually. Ties in length are broken by the ``ties`` columns and
    then by a row hash, so results are deterministic. Rows whose length is null or outside
    ``[1, capacity]`` get a null placement. All columns pass through one sort.

    Returns:
        All input rows with ``sequence_id`` (contiguous, starting at 0) and ``offset`` (the token
        offset within that sequence). Existing columns with these names are replaced.
    """
    length = when(col("length").between(1, capacity), col("length"))
    indexed_df, _ = assign_positions(pieces, -zeroifnull(length), *map(col, ties))
    counts = dict(
        indexed_df.select("row.*").groupBy(length.alias("n")).count().dropna().collect()
    )
    if not counts:
        null_long = lit(None).cast("long")
        return unpack_row(indexed_df, sequence_id=null_long, offset=null_long)
    plan = np.array(list(best_fit_decreasing(counts, capacity)), np.int64)

    def lookup_batch(positions: pa.Array) -> pa.Array:
        return _lookup_placements(Placement(*plan.T), positions.to_numpy())

    placement = arrow_udf(lookup_batch, "sequence_id long, offset long")("position")
    packed_df = indexed_df.withColumn("place", placement)
    return unpack_row(
        packed_df, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def pack_wide_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run :func:`pack_pieces`, materializing the wide ``ids`` column once without sorting it."""
    row_hash = xxhash64(to_json(pack_row_without(pieces, "ids")), "ids").alias(
        "row_hash"
    )
    row_id = monotonically_increasing_id().alias("row_id")
    staged_df = staged(
        pieces.select(struct("*").alias("row"), "length", row_hash, row_id)
    )
    placements_df = pack_pieces(staged_df.drop("row"), capacity, "row_hash").drop(
        "length", "row_hash"
    )
    packed_df = lookup(staged_df, placements_df, "row_id")
    return unpack_row(packed_df, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id`` with ``ids`` and start ``offsets``.

    Group size is bounded, since each sequence has at most ``capacity`` pieces.
    """
    return packed_df.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        array_sort(collect_list("offset")).alias("offsets"),
    )


class Placement(NamedTuple):
    """A run of sequences that each hold ``n_each`` pieces of ``length``, starting at ``offset``."""

    first_sequence: int
    n_sequences: int
    offset: int
    length: int
    n_each: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements, longest pieces first, given the number of pieces of each length.

    The best-fit sequence remains the best fit until the current length no longer fits, and adjacent
    sequences with equal free space are filled identically, so each step fills a whole run of
    sequences. Each length creates at most three runs, so the number of steps is O(capacity)
    regardless of the counts.
    """
    open_runs = _CapacitySegmentTree(capacity)
    open_runs.add(capacity, range(sum(counts.values())))
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            free_space, run = open_runs.take_tightest(length)
            n_each = min(free_space // length, n_remaining)
            filled = run[: n_remaining // n_each]
            open_runs.add(free_space, run[len(filled) :])
            open_runs.add(free_space - n_each * length, filled)
            n_remaining -= n_each * len(filled)
            yield Placement(
                filled.start, len(filled), capacity - free_space, length, n_each
            )


class _CapacitySegmentTree:
    """Runs of sequences bucketed by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, run: range) -> None:
        if run and free_space:
            self._runs[free_space].append(run)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a run with the least free space that still fits ``length``, in logarithmic time."""
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        run = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, run

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _lookup_placements(plan: Placement, positions: np.ndarray) -> pa.Array:
    """Map sort ``positions`` to sequence IDs and offsets. Each field of ``plan`` is an array."""
    sizes = plan.n_sequences * plan.n_each
    starts = np.cumsum(sizes) - sizes
    step = np.searchsorted(starts, positions, side="right") - 1
    seq_idx, piece_idx = np.divmod(positions - starts[step], plan.n_each[step])
    return pa.StructArray.from_arrays(
        [
            plan.first_sequence[step] + seq_idx,
            plan.offset[step] + piece_idx * plan.length[step],
        ],
        ["sequence_id", "offset"],
        mask=pa.array(positions >= sizes.sum()),
    )
