"""Ordered window operations that scale to billions of rows per key.

A window partitioned by key sorts all of a key's rows in one task. Here the ordering column is split into slices,
and the per-key window sees only one summary row per slice. The value carried over from other slices is then
prepended to each slice as an extra row, and the slices are scanned independently.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import round_down
from funnelhouse.functions.times import HOUR

# An aggregate that can merge its own partial results and ignores nulls: F.sum, F.min or F.max.
AggregateFn = Callable[[str], Column]

_SLICE = "_slice"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    up_to: Mapping[str, AggregateFn],
    from_on: Mapping[str, AggregateFn] | None = None,
    slice_width: int = HOUR,
) -> DataFrame:
    """Replace columns with their running aggregate per key, ordered by the non-null integer column ``order_col``.

    Columns in ``up_to`` are aggregated over the key's rows at or before the current row, and columns in ``from_on``
    over those at or after it. The window frame includes all rows tied on ``order_col``.
    """
    scans = [(name, agg_fn, F.asc_nulls_first) for name, agg_fn in up_to.items()]
    scans += [
        (name, agg_fn, F.desc_nulls_first) for name, agg_fn in (from_on or {}).items()
    ]
    carry_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys, _SLICE).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    sliced = df.withColumn(_SLICE, round_down(F.col(order_col), slice_width))
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn, _ in scans])
        .withColumns(
            {
                name: agg_fn(name).over(carry_window.orderBy(sort(_SLICE)))
                for name, agg_fn, sort in scans
            }
        )
        .dropna("all", subset=[name for name, _, _ in scans])
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(slice_window.orderBy(sort(order_col)))
                for name, agg_fn, sort in scans
            }
        )
        .filter(F.col(order_col).isNotNull())
        .drop(_SLICE)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column: str,
    output_col: str,
    slice_width: int = HOUR,
) -> DataFrame:
    """Add the lag of the non-null ``column`` per key as ``output_col``, ordered by ``order_col`` and ``column``."""
    sliced = df.withColumn(_SLICE, round_down(F.col(order_col), slice_width))
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(F.max(F.struct(order_col, column))[column].alias(column))
        .withColumn(
            column, F.lag(column).over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
        .filter(F.col(column).isNotNull())
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(
        F.asc_nulls_first(order_col), column
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, F.lag(column).over(slice_window))
        .filter(F.col(order_col).isNotNull())
        .drop(_SLICE)
    )
