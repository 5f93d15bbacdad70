"""Match identical rows between two tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_row_occurrences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row with its ``old_copies`` and ``new_copies`` counts. Comparison is null-safe."""
    combined = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    return combined.groupBy(*old.columns).agg(
        F.count_if(~F.col("_is_new")).alias("old_copies"),
        F.count_if("_is_new").alias("new_copies"),
    )


def unmatched_count(count_col: str, other_count_col: str) -> Column:
    """Count rows on one side with no match on the other, as an aggregate over `count_row_occurrences` output."""
    return F.sum(F.greatest(F.col(count_col) - F.col(other_count_col), F.lit(0)))
