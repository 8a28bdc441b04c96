"""Test Hilbert curve invariants and sharding by Hilbert index."""

import itertools
import random
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import table, add_conflicting_columns
from trialstar.llm.hilbert import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps_and_keeps_subcubes_contiguous(
    n_dimensions, bits
):
    cells = np.array([*itertools.product(range(2**bits), repeat=n_dimensions)])
    index = hilbert_index(cells, bits)
    path = cells[np.argsort(index)]
    assert sorted(index) == [*range(len(cells))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        cubes = (path >> level).reshape(-1, 2 ** (level * n_dimensions), n_dimensions)
        assert (cubes == cubes[:, :1]).all()


def test_shards_are_balanced_and_hilbert_ordered_under_skew(either_spark):
    rng = random.Random(0)
    choices = (
        [None, "", "de", "Éire", "x" * 100_000],
        [None, *range(-5, 300)],
        [None, date(2020, 1, 2), date.max],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(200)] + [
        ("de", 7, None)
    ] * 103

    def get_quantile_bucket(value, dimension):
        non_null = [row[dimension] for row in rows if row[dimension] is not None]
        midrank = (
            0
            if value is None
            else sum(v < value for v in non_null) + non_null.count(value) / 2
        )
        return int(midrank / len(non_null) * 16)

    docs = add_conflicting_columns(
        table(either_spark, "lang string, n int, day date", rows), "shard row position"
    )
    assigned = assign_shards(docs, ["lang", "n", "day"], 8, bits=4)
    sharded = assigned.orderBy("shard", "slot").collect()
    assert Counter(row[:3] for row in sharded) == Counter(rows)
    cells = np.array(
        [[get_quantile_bucket(row[i], i) for i in range(3)] for row in sharded]
    )
    expected_indices = hilbert_index(cells, 4).tolist()
    assert (
        [row.curve_index for row in sharded]
        == expected_indices
        == sorted(expected_indices)
    )
    sizes = Counter(row.shard for row in sharded)
    assert sorted(sizes) == [*range(8)] and set(sizes.values()) == {37, 38}
    assert [row.slot for row in sharded] == [
        slot for n in sizes.values() for slot in range(n)
    ]
    assert {(row.row, row.position, row["odd.name"]) for row in sharded} == {
        ("mine",) * 3
    }


def test_min_max_statistics_allow_file_skipping_on_either_dimension(spark, tmp_path):
    rows = [(x**3, y) for x in range(64) for y in range(64)]
    sharded = assign_shards(table(spark, "x long, y long", rows), ["x", "y"], 4)
    write_shards(sharded, f"{tmp_path}/shards", rows_per_file=64)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot", "curve_index"),
        rows,
    )
    assert (
        shard_bounds(sharded, ["x", "y"]).where("5 BETWEEN y.min AND y.max").count()
        == 2
    )

    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    assert len(row_groups) == 64
    for column in (0, 1):
        statistics = [row_group.column(column).statistics for row_group in row_groups]
        assert sum(bounds.min <= 27 <= bounds.max for bounds in statistics) == 8


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_all_null_input_with_fewer_rows_than_shards(spark, n_rows):
    sharded = assign_shards(table(spark, "x double", [(None,)] * n_rows), ["x"], 8)
    assert_same_rows(sharded.select("shard", "slot"), [(0, 0), (2, 0), (5, 0)][:n_rows])
