"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.timeline import with_running_aggregates


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    slice_width: int,
) -> DataFrame:
    """Return the row count (``rows``), non-null count (``values``) and ``p<percent>`` of an integer ``column`` per key.

    A percentile is the smallest value with at least that percentage of values at or below it. Spark's
    ``percentile_disc`` holds a group's values in one task's memory; this computes cumulative counts over a
    histogram instead, in slices of ``slice_width`` values.
    """
    non_null_count = F.when(F.col(column).isNotNull(), F.col("count")).otherwise(0)
    histogram = (
        df.groupBy(*keys, column)
        .count()
        .withColumns(
            {
                "_at": F.coalesce(column, F.lit(0)),
                "_up_to": non_null_count,
                "_from_on": non_null_count,
            }
        )
    )
    cumulative = with_running_aggregates(
        histogram, keys, "_at", {"_up_to": F.sum}, {"_from_on": F.sum}, slice_width
    )
    total_count = F.col("_up_to") + F.col("_from_on") - non_null_count
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("rows"),
        F.sum(non_null_count).alias("values"),
        *[
            F.min(
                F.when(F.col("_up_to") * 100 >= total_count * percent, F.col(column))
            ).alias(f"p{percent}")
            for percent in percents
        ],
    )
