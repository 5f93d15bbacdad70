"""Change detection between two versions of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import total
from funnelhouse.functions.text import fingerprint
from funnelhouse.operators.matching import count_row_occurrences, unmatched_count
from funnelhouse.operators.skew import lookup_join


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` whose rows differ between two snapshots, listing the changed columns.

    Keys may be duplicated or null. Identical rows are matched one-to-one. A column counts as changed if,
    for that key, any of its values appears in only one snapshot.
    """
    row_counts = count_row_occurrences(old, new)
    change_type = (
        F.when(F.sum("old_copies") == 0, "inserted")
        .when(F.sum("new_copies") == 0, "deleted")
        .otherwise("updated")
    )
    changes = (
        row_counts.groupBy(key)
        .agg(
            change_type.alias("change_type"),
            unmatched_count("old_copies", "new_copies").alias("rows_removed"),
            unmatched_count("new_copies", "old_copies").alias("rows_added"),
        )
        .filter(F.col("rows_removed") + F.col("rows_added") > 0)
    )
    value_columns = [
        F.col(name).cast("string").alias(name) for name in old.columns if name != key
    ]
    is_one_sided = F.least(F.sum("old_copies"), F.sum("new_copies")) == 0
    changed_column = F.when(
        F.col("is_one_sided") & (F.col("change_type") == "updated"), F.col("column")
    )
    # Unpivot only the rows that belong to changed keys.
    return (
        lookup_join(row_counts, changes, [key])
        .unpivot(
            [*changes.columns, "old_copies", "new_copies"],
            value_columns,
            "column",
            "cell",
        )
        .groupBy(*changes.columns, "column", "cell")
        .agg(is_one_sided.alias("is_one_sided"))
        .groupBy(*changes.columns)
        .agg(
            F.array_join(F.sort_array(F.collect_set(changed_column)), ",").alias(
                "changed_columns"
            )
        )
    )


def table_drift(target: DataFrame, source: DataFrame, date_column: str) -> DataFrame:
    """Return the dates where a table differs from its cleaned source. Updated rows count as both missing and stale."""
    comparison_columns = [date_column, fingerprint(*source.columns).alias("row")]
    return (
        count_row_occurrences(
            target.select(comparison_columns), source.select(comparison_columns)
        )
        .groupBy(F.col(date_column).alias("data_date"))
        .agg(
            F.sum("old_copies").alias("loaded_rows"),
            F.sum("new_copies").alias("source_rows"),
            unmatched_count("new_copies", "old_copies").alias("missing_rows"),
            unmatched_count("old_copies", "new_copies").alias("stale_rows"),
        )
        .filter(F.col("missing_rows") + F.col("stale_rows") > 0)
    )


def restated_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the dates and channels whose sessions or orders differ between two versions of the funnel table."""

    def sum_metric(name: str, side: str) -> Column:
        return total(F.when(F.col("side") == side, F.col(name))).alias(f"{name}_{side}")

    change_type = (
        F.when(F.every(F.col("side") == "after"), "new")
        .when(F.every(F.col("side") == "before"), "removed")
        .otherwise("restated")
    )
    return (
        before.withColumn("side", F.lit("before"))
        .unionByName(after.withColumn("side", F.lit("after")))
        .groupBy("event_dt", "channel")
        .agg(
            *[
                sum_metric(name, side)
                for name in ("sessions", "orders")
                for side in ("before", "after")
            ],
            change_type.alias("change_type"),
        )
        .filter("sessions_before != sessions_after OR orders_before != orders_after")
    )
