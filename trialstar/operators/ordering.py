"""Distributed row numbering and window functions that never need a whole group in one task.

Spark evaluates each window group in one task, and an unpartitioned window in a single task. Here
rows are instead sorted into evenly sized range partitions. Each partition is processed
independently and then adjusted with a few carry values from the other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

from trialstar.operators.checkpoints import Measured, measure

Order = Sequence[Column | str]

_POSITION = "_position"
_PARTITION = "_slice"

# monotonically_increasing_id() uses this many low bits for the row index, and the rest for the
# partition id.
_ROW_BITS = 33


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each value of ``keys``, sorted by ``order_by``.

    Spark applies this limit on both sides of the shuffle (``WindowGroupLimit``), so a hot key
    shuffles only one row per input task and does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(_POSITION, row_number).where(col(_POSITION) == 1).drop(_POSITION)
    )


def number_rows_single_partition(
    df: DataFrame, order_by: Order, name: str
) -> DataFrame:
    """Like :func:`number_rows`, but in a single task, for bounded results such as a top ten."""
    return df.withColumn(
        name, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def number_rows(df: DataFrame, order_by: Order, name: str, start: int = 1) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers from ``start``, sorted by ``order_by``.

    The numbering is deterministic only if ``order_by`` has no ties.
    """
    return number_rows_measured(df, order_by, name, start).frame


def number_rows_measured(
    df: DataFrame, order_by: Order, name: str, start: int = 1
) -> Measured:
    """Like :func:`number_rows`, but include the size so that a lookup need not measure it again."""
    ordered, is_split = _sort_into_partitions(df, order_by)
    number = _row_in_partition() + start
    if is_split:
        sizes = dict(ordered.frame.groupBy(_PARTITION).count().collect())
        offsets = accumulate((sizes.get(i, 0) for i in range(max(sizes))), initial=0)
        number += expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION}]"
        )
    return replace(
        ordered,
        frame=ordered.frame.withColumn(name, number).drop(_POSITION, _PARTITION),
    )


@dataclass(frozen=True)
class DistributedWindowFunction:
    """A window function split into three phases, so it can run over groups that span partitions.

    Attributes:
        summary: The partial aggregate of a group's rows within one partition.
        handed_over: Computes a partition's carry value from the group's partial aggregates.
        result: Computes a row's value from the carry value and the partition-local window.
    """

    summary: Column
    handed_over: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> DistributedWindowFunction:
    """Compute the cumulative sum of the non-null ``value`` in a group, through the current row."""
    return DistributedWindowFunction(
        F.sum(value),
        lambda partial, w: F.sum(partial).over(
            w.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda carry, w: zeroifnull(carry)
        + F.sum(value).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def group_sum(value: Column) -> DistributedWindowFunction:
    """Compute the sum of ``value`` over the whole group."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    return DistributedWindowFunction(
        F.sum(value),
        lambda partial, w: F.sum(partial).over(w.rowsBetween(*unbounded)),
        lambda total, w: coalesce(total, F.sum(value).over(w.rowsBetween(*unbounded))),
    )


def lag(value: Column) -> DistributedWindowFunction:
    """Get ``value`` from the previous row, or null for the group's first row."""
    return _offset_function(value, max_by, F.lag)


def lead(value: Column) -> DistributedWindowFunction:
    """Get ``value`` from the next row, or null for the group's last row."""
    return _offset_function(value, min_by, F.lead)


@dataclass(frozen=True)
class SortedGroups:
    """Rows sorted within their groups, supporting window functions over groups of any size."""

    _placed: DataFrame
    _keys: tuple[str, ...]
    _split_groups: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Order) -> "SortedGroups":
        """Sort ``df`` by ``order_by`` within each value of ``keys``, which must not be null."""
        ordered, is_split = _sort_into_partitions(df, [*keys, *order_by])
        # A group that spans partitions must hold the first row of one, so there is at most one
        # such group per partition.
        boundary_keys = ordered.frame.where(_row_in_partition() == 0).select(*keys)
        return cls(ordered.frame, tuple(keys), boundary_keys if is_split else None)

    def where(self, condition: Column) -> "SortedGroups":
        """Filter rows, preserving their order without sorting again."""
        return replace(self, _placed=self._placed.where(condition))

    def with_columns(self, **funcs: DistributedWindowFunction) -> "SortedGroups":
        """Add a new column for each window function in ``funcs``."""
        local_window = Window.partitionBy(*self._keys, _PARTITION).orderBy(_POSITION)
        results = {
            name: func.result(col(name), local_window) for name, func in funcs.items()
        }
        return replace(self, _placed=self._with_handovers(funcs).withColumns(results))

    def rows(self) -> DataFrame:
        """Return the DataFrame with any added columns, dropping the internal ones."""
        return self._placed.drop(_POSITION, _PARTITION)

    def _with_handovers(self, funcs: dict[str, DistributedWindowFunction]) -> DataFrame:
        if self._split_groups is None:
            return self._placed.withColumns(dict.fromkeys(funcs, lit(None)))
        keys = list(self._keys)
        window = Window.partitionBy(*keys).orderBy(_PARTITION)
        # Both broadcasts are bounded: at most one and two rows per partition, respectively.
        carry_values = (
            self._placed.join(broadcast(self._split_groups), keys, "left_semi")
            .groupBy(*keys, _PARTITION)
            .agg(*(func.summary.alias(name) for name, func in funcs.items()))
            .withColumns(
                {name: f.handed_over(col(name), window) for name, f in funcs.items()}
            )
        )
        return self._placed.join(broadcast(carry_values), [*keys, _PARTITION], "left")


def _offset_function(
    value: Column, boundary_agg: Callable[..., Column], shift: Callable[..., Column]
) -> DistributedWindowFunction:
    def compute_result(carry: Column, w: WindowSpec) -> Column:
        is_boundary = shift(_POSITION).over(w).isNull()
        return when(is_boundary, carry).otherwise(shift(value).over(w))

    return DistributedWindowFunction(
        boundary_agg(value, _POSITION),
        lambda boundary, w: shift(boundary).over(w),
        compute_result,
    )


def _sort_into_partitions(df: DataFrame, order_by: Order) -> tuple[Measured, bool]:
    """Sort ``df`` and record each row's partition id and position.

    Also returns whether there are multiple partitions. The checkpoint keeps positions stable: Spark
    resamples range boundaries on every execution of a sort, so two readers could otherwise disagree.
    """
    positioned = df.orderBy(*order_by).withColumn(
        _POSITION, monotonically_increasing_id()
    )
    ordered = measure(
        positioned.withColumn(_PARTITION, shiftright(_POSITION, _ROW_BITS).cast("int")),
        last_slice=F.max(_PARTITION),
    )
    return ordered, bool(ordered.figures["last_slice"])


def _row_in_partition() -> Column:
    return col(_POSITION).bitwiseAND(2**_ROW_BITS - 1)
