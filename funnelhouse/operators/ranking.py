"""Rank rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise

# Number of ranges covering rates up to 1. They are equal-width on a square-root scale, so narrowest near zero.
_RANGES_PER_ROOT = 10_000


def with_rank(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the descending rank as ``output_col``: 1 plus the number of the key's rows with a greater ``column``.

    A ranking window would sort a key's entire long tail in one task. Instead, equal values are counted first; one
    window runs within each narrow value range and another over the range totals. ``column`` must be non-negative.
    """
    df = materialise(df, "unranked")
    value_range = F.floor(F.sqrt(column) * _RANGES_PER_ROOT).alias("_range")
    counts = df.groupBy(*keys, column).count().select("*", value_range)

    def count_rows_above(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        ) - F.col("count")

    ranges = counts.groupBy(*keys, "_range").agg(F.sum("count").alias("count"))
    ranges = ranges.select(
        *keys, "_range", count_rows_above(keys, "_range").alias("_above")
    )
    rank = (F.col("_above") + count_rows_above([*keys, "_range"], column) + 1).cast(
        "int"
    )
    ranks = adaptive_join(counts, ranges, [*keys, "_range"]).select(
        *keys, column, rank.alias(output_col)
    )
    return adaptive_join(df, ranks, [*keys, column])
