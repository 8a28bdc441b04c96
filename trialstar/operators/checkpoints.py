"""Reliable checkpoints with size statistics and observed metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from trialstar.jvm import observed_metrics, own_folder, drop_size_estimates
from trialstar.session import make_scratch_path, ensure_checkpoint_dir

_WORD_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with size statistics for choosing downstream strategies."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory, so they survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return drop_size_estimates(rows.checkpoint())


def staged(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that readers benefit from column pruning."""
    return _checkpoint_to_parquet(rows, make_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def staging(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`staged` that deletes the staged files on exit."""
    with own_folder(
        rows.sparkSession, ensure_checkpoint_dir(rows.sparkSession)
    ) as temp_dir:
        yield _checkpoint_to_parquet(rows, f"{temp_dir}/rows")


def measure(rows: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``rows``, computing its size and the aggregate ``metrics`` in the same pass."""
    row_bytes_sql = " + ".join(
        [f"{_WORD_BYTES}L", *map(_estimated_bytes_sql, rows.schema.fields)]
    )
    observed = rows.observe(
        "measured",
        expr("count(*) AS n_rows"),
        expr(f"coalesce(sum({row_bytes_sql}), 0) AS n_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    df = checkpoint(observed)
    stats = observed_metrics(observed, "measured")
    return Measured(
        df, stats["n_rows"], stats["n_bytes"], {name: stats[name] for name in metrics}
    )


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _estimated_bytes_sql(field: StructField) -> str:
    """Build a SQL expression estimating the in-memory size of a ``field`` value in bytes."""
    name = f"`{field.name}`"
    content_bytes = f"octet_length(CAST({name} AS STRING))"
    if isinstance(field.dataType, (ArrayType, MapType)):
        return f"{_WORD_BYTES} + coalesce({content_bytes} + {_WORD_BYTES} * size({name}), 0)"
    if isinstance(field.dataType, (StringType, StructType)):
        return f"{_WORD_BYTES} + coalesce({content_bytes}, 0)"
    return str(_WORD_BYTES)
