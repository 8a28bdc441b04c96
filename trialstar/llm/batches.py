"""Utilities for processing Arrow batches inside tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

SLICE_BYTES = 2 * 2**20

# Stay below Spark's 64 MiB default: several copies of each batch are held off-heap and in Python.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model`` with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(model)))


class _PickledValue:
    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (self._content,)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the ``text`` column, giving one ``return_type`` value per row."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_slices(texts, slice_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(map_slices, return_type)(col("text").cast("string"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, slice) pairs of about ``n_bytes`` of whole texts. Nulls become empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    total = ends.max(initial=0) + 1
    split_points = np.flatnonzero(np.diff(ends * round(total / n_bytes) // total)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield start, texts[start:stop].fill_null("")
        # Arrow's allocator would otherwise retain several times the memory that a slice needs.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return the row indices and the words, in order."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten ``lists`` and return the row indices and values of the non-empty strings."""
    values = lists.flatten()
    non_empty = pc.greater(pc.binary_length(values), 0)
    return pc.list_parent_indices(lists).filter(non_empty).to_numpy(), values.filter(
        non_empty
    )


def to_list_array(
    rows: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by their row indices, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets (each start, then the final end) and concatenated bytes of ``strings``."""
    binary = strings.cast(pa.large_binary())
    _, offsets, content = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return bounds - bounds[0], content[bounds[0] : bounds[-1]].to_pybytes()


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int = 200_000
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``n_rows``, keeping groups intact."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = [batch[last_group_start:]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
