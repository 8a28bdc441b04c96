"""Count keys (such as words) in texts, and sum per-key values over each text.

The key table grows with the corpus and stays distributed. Only the most frequent keys are
broadcast, up to a fixed size in bytes. They cover most occurrences and all hot keys, so the join
on the remaining keys is small and free of skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from trialstar.llm.batches import (
    to_list_array,
    map_texts,
    limit_arrow_batch_size,
    share,
    iter_text_slices,
)
from trialstar.llm.positions import pack_row_without, unpack_row
from trialstar.operators.checkpoints import staged

# Extracts keys from texts, yielding chunks of (ascending row indices, keys).
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]

FREQUENT_BYTES = 16 * 2**20

_MAX_BUFFERED_COUNTS = 1_200_000
_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class KeyValues:
    """A lookup table of numeric values for every key in a corpus.

    Attributes:
        table: One row per ``key``, with its occurrence count ``n_all`` and the ``values`` columns.
    """

    keys_of: KeyExtractor
    table: DataFrame
    values: tuple[str, ...]


def count_keys(
    docs: DataFrame, is_training: Column, extractor: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in all texts (``n_all``) and in the training texts (``n_train``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for counts in _iter_partial_counts(batches, extractor):
            buffer.append(counts)
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    training_flag = is_training.eqNullSafe(True).alias("trains")
    flagged = docs.select(col("text").cast("string"), training_flag)
    return (
        flagged.mapInArrow(count_partition, f"key {key_type}, n_all long, n_train long")
        .groupBy("key")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train"))
    )


def sum_over_keys(
    docs: DataFrame, *sources: KeyValues, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return ``docs`` without ``text``, adding the sum of each value over the text's keys."""
    parts = {f"part_{i}": source for i, source in enumerate(sources)}
    # Placeholder sum columns keep the row struct non-empty, since Parquet rejects empty structs.
    docs = docs.withColumns(
        {name: lit(0.0) for source in sources for name in source.values}
    )
    partial_sums = staged(
        docs.select(
            monotonically_increasing_id().alias("id"),
            pack_row_without(docs, "text"),
            *(
                _sum_frequent_keys(source, frequent_bytes).alias(part)
                for part, source in parts.items()
            ),
        )
    )
    joined = partial_sums
    for part, source in parts.items():
        rare_keys = partial_sums.select("id", explode(f"{part}.rare_keys").alias("key"))
        # Spark's size estimate ignores rows added by explode, so prevent a broadcast join.
        grouped = rare_keys.hint("merge").join(source.table, "key").groupBy("id")
        joined = joined.join(
            grouped.agg(*(F.sum(v).alias(v) for v in source.values)), "id", "left"
        )
    totals = {
        v: col(part)[v] + zeroifnull(v) for part in parts for v in parts[part].values
    }
    return unpack_row(joined, **totals)


def _iter_partial_counts(
    batches: Iterator[pa.RecordBatch], extractor: KeyExtractor
) -> Iterator[pa.Table]:
    for batch in batches:
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        for start, texts in iter_text_slices(batch["text"]):
            for rows, keys in extractor(texts):
                encoded = keys.dictionary_encode()
                codes = encoded.indices.to_numpy()
                n_keys = len(encoded.dictionary)
                n_all = np.bincount(codes, minlength=n_keys)
                n_train = n_all - np.bincount(
                    codes[~is_training[start:][rows]], minlength=n_keys
                )
                yield pa.table(
                    {"key": encoded.dictionary, "n_all": n_all, "n_train": n_train}
                )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = by_key.aggregate([("n_all", "sum"), ("n_train", "sum")])
    return sums.select(["key", "n_all_sum", "n_train_sum"]).rename_columns(
        counts[0].column_names
    )


def _collect_frequent_keys(source: KeyValues, max_bytes: int) -> pa.Table:
    """Collect the keys and values of the highest frequency bands that fit within ``max_bytes``."""
    band = floor(log2("n_all") * _BANDS_PER_DOUBLING)
    is_string = dict(source.table.dtypes)["key"] == "string"
    row_bytes = (octet_length("key") if is_string else lit(0)) + 8 * (
        1 + len(source.values)
    )
    bands = sorted(
        source.table.groupBy(band).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    n_selected = sum(
        total <= max_bytes for total in accumulate(size for _, size in bands)
    )
    is_frequent = band >= bands[n_selected - 1][0] if n_selected else lit(False)
    return source.table.where(is_frequent).select("key", *source.values).toArrow()


def _sum_frequent_keys(source: KeyValues, max_bytes: int) -> Column:
    """Return a struct of the sums over a text's frequent keys, plus its remaining ``rare_keys``."""
    frequent = _FrequentKeys(source.keys_of, _collect_frequent_keys(source, max_bytes))
    broadcast = share(source.table.sparkSession, frequent)
    fields = [f"{name} double" for name in source.values]
    fields.append(f"rare_keys array<{dict(source.table.dtypes)['key']}>")
    return map_texts(lambda texts: broadcast.value.sums(texts), ", ".join(fields))


class _FrequentKeys:
    def __init__(self, extractor: KeyExtractor, table: pa.Table):
        self._keys_of = extractor
        self._keys = table["key"].combine_chunks()
        # Missing keys get index -1, which selects the appended zero.
        self._values = {
            name: np.append(table[name], 0.0) for name in table.column_names[1:]
        }
        self._index: pd.Index | None = None

    def sums(self, texts: pa.Array) -> pa.Array:
        if self._index is None:
            self._index = pd.Index(self._keys.to_numpy(zero_copy_only=False))
        sums = {name: np.zeros(len(texts)) for name in self._values}
        rare_rows, rare_keys = [], []
        for rows, keys in self._keys_of(texts):
            encoded = keys.dictionary_encode()
            key_indices = self._index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            codes = encoded.indices.to_numpy().astype(np.intp)
            for name, values in self._values.items():
                sums[name] += np.bincount(rows, values[key_indices][codes], len(texts))
            rare_indices = np.flatnonzero((key_indices < 0)[codes])
            rare_rows.append(rows[rare_indices])
            rare_keys.append(keys.take(rare_indices))
        lists = to_list_array(
            np.concatenate(rare_rows), pa.concat_arrays(rare_keys), len(texts)
        )
        return pa.StructArray.from_arrays([*sums.values(), lists], [*sums, "rare_keys"])
