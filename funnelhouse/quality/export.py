"""Data quality audits for the raw web analytics export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.cleaning.events import flatten_rows
from funnelhouse.functions.events import (
    PURCHASE,
    VISITOR_ID,
    event_fingerprint,
    has_event_name,
    is_order,
    get_event_parameter,
)
from funnelhouse.functions.numbers import safe_divide, total
from funnelhouse.functions.times import parse_compact_date, parse_date
from funnelhouse.plans.loads import WEB_RELOAD_DATES
from funnelhouse.sources.web_export import SHARD, is_final, shard_day

VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")


def shard_audit(export: DataFrame) -> DataFrame:
    """Count each shard's invalid dates, exact duplicates, and rows that are early, late or past the reload window."""
    lag_days = F.datediff("shard_date", "day")

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        export.groupBy(SHARD, "event_date", event_fingerprint())
        .count()
        .groupBy(SHARD, "event_date")
        .agg(F.sum("count").alias("count"), F.count("*").alias("distinct_rows"))
        .withColumns(
            {
                "shard_date": parse_compact_date(shard_day()),
                "day": parse_date(F.col("event_date")),
            }
        )
        .groupBy(SHARD, "shard_date", is_final().alias("is_final"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(F.col("day").isNull()).alias("bad_dates"),
            count_rows_where(lag_days < 0).alias("early_rows"),
            count_rows_where(lag_days.between(1, WEB_RELOAD_DATES - 1)).alias(
                "late_rows"
            ),
            count_rows_where(lag_days >= WEB_RELOAD_DATES).alias("too_late_rows"),
            (F.sum("count") - F.sum("distinct_rows")).alias("repeated_rows"),
        )
    )


def window_coverage(export: DataFrame) -> DataFrame:
    """Count the rows that daily loads would miss at each window length (``reload_dates``) where coverage changes.

    The final load of a date reads only shards from that date onward, so early rows are missed at any window length.
    """
    lag_days = F.datediff(parse_compact_date(F.col(SHARD)), "event_date")
    # Both windows are unpartitioned, but they process only one row per reload window length.
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy(F.asc_nulls_last("reload_dates"))
    metrics = {}
    for name in ("events", "purchases"):
        loaded_count = F.sum(name).over(cumulative_window)
        metrics |= {
            f"{name}_loaded": loaded_count,
            f"{name}_lost": F.sum(name).over(global_window) - loaded_count,
        }
    return (
        flatten_rows(export.filter(is_final()), keep=[SHARD])
        .groupBy(F.when(lag_days >= 0, lag_days + 1).alias("reload_dates"))
        .agg(F.count("*").alias("events"), F.count_if(is_order()).alias("purchases"))
        .withColumns(metrics)
        .withColumn(
            "coverage",
            safe_divide("events_loaded", F.col("events_loaded") + F.col("events_lost")),
        )
        .dropna(subset="reload_dates")
        .drop("events", "purchases")
    )


def parameter_profile(export: DataFrame) -> DataFrame:
    """Profile frequency, duplicate keys and value types per event name and parameter key."""

    def has_same_key(offset: int) -> Column:
        previous_pos = F.col("pos") - offset
        return (previous_pos >= 0) & F.get("sorted", previous_pos)["key"].eqNullSafe(
            F.col("entry.key")
        )

    # Each event's entries are sorted by key, so the preceding entries identify a key's first and second occurrence.
    not_null_conditions = {
        f"{field}s": F.col(f"entry.value.{field}").isNotNull() for field in VALUE_FIELDS
    }
    count_conditions = {
        "entries": F.lit(True),
        "events": ~has_same_key(1),
        "events_repeating": has_same_key(1) & ~has_same_key(2),
        **not_null_conditions,
        "without_value": ~F.greatest(*not_null_conditions.values()),
    }
    return (
        export.select("event_name", F.sort_array("event_params").alias("sorted"))
        .select("*", F.posexplode("sorted").alias("pos", "entry"))
        .groupBy(
            "event_name",
            F.col("entry.key").alias("param_key"),
            F.col("entry.value.string_value").alias("text"),
        )
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy("event_name", "param_key")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.count("text").alias("distinct_strings"),
            F.max(F.length("text")).alias("longest_string"),
        )
    )


def dropped_purchases(export: DataFrame) -> DataFrame:
    """Count purchase events and ignored amounts per day and outcome (loaded, or the reason for being dropped)."""
    outcome = (
        F.when(~has_event_name(PURCHASE), "wrong_case")
        .when(get_event_parameter("transaction_id").isNotNull(), "loaded")
        .when(
            get_event_parameter("transaction_id", "int_value").isNotNull(), "integer_id"
        )
        .otherwise("no_id")
    )
    has_other_value = (
        get_event_parameter("value", "float_value").isNotNull()
        | get_event_parameter("value").isNotNull()
    )
    purchases = export.filter((F.lower("event_name") == PURCHASE) & is_final())
    return (
        flatten_rows(
            purchases,
            keep=[outcome.alias("outcome"), has_other_value.alias("has_other_value")],
        )
        .groupBy("event_date", "outcome")
        .agg(
            F.count("*").alias("events"),
            F.count("value").alias("with_value"),
            F.count_if(F.col("value").isNull() & F.col("has_other_value")).alias(
                "value_ignored"
            ),
            F.count_distinct(VISITOR_ID).alias("visitors"),
        )
    )
