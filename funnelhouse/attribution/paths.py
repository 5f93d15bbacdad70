"""Conversion paths: the channel sequences that lead to a first order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID
from funnelhouse.functions.numbers import safe_divide, round_down
from funnelhouse.functions.times import HOUR
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise

SEPARATOR = " > "


def _concat_ordered(order_col: str, value_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col],
        SEPARATOR,
    )


def converting_paths(steps: DataFrame) -> DataFrame:
    """Return the visitor count, converter count and conversion rate of each full path that has a conversion.

    Paths are built in hourly segments, whose lengths are summed before concatenation. A path longer than the
    longest converting path cannot match any, so it is dropped early to avoid building huge strings for bots.
    """
    segments = steps.groupBy(
        VISITOR_ID, "converted", round_down(F.col("at"), HOUR).alias("hour")
    ).agg(_concat_ordered("at", "channel").alias("piece"))
    segments = materialise(segments, "path-pieces")
    lengths = segments.groupBy(VISITOR_ID, "converted").agg(
        F.sum(F.length("piece") + len(SEPARATOR)).alias("length")
    )
    max_converting_length = (
        lengths.filter("converted").agg(F.zeroifnull(F.max("length"))).scalar()
    )
    long_path_visitors = lengths.filter(F.col("length") > max_converting_length).select(
        VISITOR_ID
    )
    return (
        adaptive_join(segments, long_path_visitors, [VISITOR_ID], "left_anti")
        .groupBy(VISITOR_ID, "converted")
        .agg(_concat_ordered("hour", "piece").alias("path"))
        .groupBy("path")
        .agg(
            F.count("*").alias("visitors"), F.count_if("converted").alias("converters")
        )
        .filter(F.col("converters") > 0)
        .withColumn("conv_rate", safe_divide("converters", "visitors"))
    )
