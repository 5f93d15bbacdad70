"""Attribute each order to the touches in its look-back window without a range join.

Joining orders to touches would be quadratic for a visitor with many of both. Instead, time is split into
buckets (``frame``) as long as the window, and each touch emits two rows: an *entry* when it enters the window,
and an *expiry* in the next bucket. An order's touches are then the entries up to its timestamp plus the
expiries from its timestamp onward, within its own bucket. Both can be computed as running aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID, has_visitor
from funnelhouse.functions.numbers import safe_divide, round_down
from funnelhouse.functions.times import to_micros
from funnelhouse.operators.skew import lookup_join
from funnelhouse.operators.timeline import AggregateFn, with_running_aggregates
from funnelhouse.session import materialise

LOOK_BACK = timedelta(hours=720)
HALF_LIFE = timedelta(hours=168)
DIRECT = "(direct)/(none)"

_FRAME_KEYS = (VISITOR_ID, "frame")


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _build_timeline(
    touches: DataFrame, orders: DataFrame, look_back: timedelta
) -> DataFrame:
    """Union the orders with an entry row and an expiry row for each touch by a visitor who has orders."""
    window_micros = to_micros(look_back)
    entry_and_expiry = F.stack(
        F.lit(2), F.lit("entry"), "at", F.lit("expiry"), F.col("at") + window_micros
    ).alias("kind", "at")
    buyer_touches = lookup_join(
        touches, orders.select(VISITOR_ID).distinct(), [VISITOR_ID]
    )
    timeline = buyer_touches.select(
        VISITOR_ID, "channel", F.col("at").alias("touched_at"), entry_and_expiry
    ).unionByName(
        orders.select(
            VISITOR_ID,
            "transaction_id",
            F.lit("order").alias("kind"),
            F.unix_micros("order_ts").alias("at"),
        ),
        allowMissingColumns=True,
    )
    # Orders without a visitor have no touches. Bucket them by transaction id hash to avoid a hot key.
    bucket = F.when(has_visitor(), round_down(F.col("at"), window_micros)).otherwise(
        F.hash("transaction_id")
    )
    return materialise(timeline.withColumn("frame", bucket), "timeline")


def _with_running_aggregates(
    timeline: DataFrame, measures: dict[str, tuple[AggregateFn, Column]]
) -> DataFrame:
    """Aggregate each measure over entries up to each row (``entered_*``) and expiries from it onward (``unexpired_*``)."""
    entry_measures = {f"entered_{name}": measure for name, measure in measures.items()}
    expiry_measures = {
        f"unexpired_{name}": measure for name, measure in measures.items()
    }
    values = {
        name: F.when(_is_kind("entry"), value)
        for name, (_, value) in entry_measures.items()
    }
    values |= {
        name: F.when(_is_kind("expiry"), value)
        for name, (_, value) in expiry_measures.items()
    }
    return with_running_aggregates(
        timeline.withColumns(values),
        _FRAME_KEYS,
        "at",
        up_to={name: agg_fn for name, (agg_fn, _) in entry_measures.items()},
        from_on={name: agg_fn for name, (agg_fn, _) in expiry_measures.items()},
    )


def _window_sum(name: str) -> Column:
    return F.zeroifnull(f"entered_{name}") + F.zeroifnull(f"unexpired_{name}")


def first_and_last_touch(
    touches: DataFrame, orders: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return each order's first, last and last non-direct channel, and its touch count."""
    touch = F.struct("touched_at", "channel")
    measures = {
        "first": (F.min, touch),
        "last": (F.max, touch),
        "last_non_direct": (F.max, F.when(F.col("channel") != DIRECT, touch)),
        "touches": (F.sum, F.lit(1)),
    }
    merge_fns = {"first": F.least, "last": F.greatest, "last_non_direct": F.greatest}
    return (
        _with_running_aggregates(_build_timeline(touches, orders, look_back), measures)
        .filter(_is_kind("order"))
        .select(
            "transaction_id",
            *[
                merge_fn(f"entered_{name}", f"unexpired_{name}")["channel"].alias(
                    f"{name}_channel"
                )
                for name, merge_fn in merge_fns.items()
            ],
            _window_sum("touches").alias("touches"),
        )
    )


def multi_touch_credit(
    touches: DataFrame,
    orders: DataFrame,
    look_back: timedelta = LOOK_BACK,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Return the number of orders each channel touched, with its linear and time-decay credit.

    The first pass computes each order's touch count and total weight. The second runs in the opposite
    direction and sums the order shares for each touch. Orders without touches are credited to the null channel.
    """
    # Only weight ratios matter. Measuring from the bucket start keeps the weights in a narrow numeric range.
    weight = F.pow(
        F.lit(2.0), (F.col("touched_at") - F.col("frame")) / to_micros(half_life)
    )
    timeline = _build_timeline(touches, orders, look_back).withColumn("weight", weight)
    running_totals = _with_running_aggregates(
        timeline, {"touches": (F.sum, F.lit(1)), "weight": (F.sum, F.col("weight"))}
    )
    shares = running_totals.filter(_is_kind("order")).select(
        *_FRAME_KEYS,
        "at",
        "kind",
        F.lit(1).alias("orders"),
        safe_divide(F.lit(1), _window_sum("touches")).alias("even"),
        safe_divide(F.lit(1), _window_sum("weight")).alias("per_weight"),
    )
    shares = materialise(shares, "order-shares")

    unattributed = shares.filter(F.isnull("even")).select(
        F.lit(None).cast("string").alias("channel"),
        "orders",
        F.lit(1.0).alias("linear"),
        F.lit(1.0).alias("decay"),
    )
    return (
        _credit_per_frame(timeline.filter(~_is_kind("order")), shares)
        .select(*unattributed.columns)
        .unionByName(unattributed)
        .groupBy("channel")
        .agg(
            F.sum("orders").alias("orders_touched"),
            F.sum("linear").alias("linear_orders"),
            F.sum("decay").alias("decay_orders"),
        )
        .filter(F.col("orders_touched") > 0)
    )


def _credit_per_frame(touches: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum credit per visitor, bucket and channel, crediting entries for later orders and expiries for earlier ones."""
    measures = ("orders", "even", "per_weight")
    directional_columns = {
        f"{direction}_{name}": F.col(name)
        for direction in ("earlier", "later")
        for name in measures
    }
    # Break timestamp ties as entry < order < expiry, so an order sorts strictly before or after each touch row.
    position = (F.col("at") - F.col("frame")) * 3 + F.when(_is_kind("entry"), 0).when(
        _is_kind("order"), 1
    ).otherwise(2)
    running_totals = with_running_aggregates(
        touches.unionByName(
            shares.withColumns(directional_columns), allowMissingColumns=True
        ).withColumn("position", position),
        _FRAME_KEYS,
        "position",
        up_to={f"earlier_{name}": F.sum for name in measures},
        from_on={f"later_{name}": F.sum for name in measures},
    )

    def attributed_sum(name: str) -> Column:
        return F.zeroifnull(
            F.when(_is_kind("entry"), F.col(f"later_{name}")).otherwise(
                F.col(f"earlier_{name}")
            )
        )

    def max_orders_touched(kind: str) -> Column:
        return F.zeroifnull(F.max(F.when(_is_kind(kind), attributed_sum("orders"))))

    # A channel covers a prefix and a suffix of the bucket's orders. If they overlap, cap the count at the total.
    orders_in_bucket = F.zeroifnull("earlier_orders") + F.zeroifnull("later_orders")
    return (
        running_totals.filter(~_is_kind("order"))
        .groupBy(*_FRAME_KEYS, "channel")
        .agg(
            F.least(
                max_orders_touched("entry") + max_orders_touched("expiry"),
                F.max(orders_in_bucket),
            ).alias("orders"),
            F.sum(attributed_sum("even")).alias("linear"),
            F.sum(attributed_sum("per_weight") * F.col("weight")).alias("decay"),
        )
    )
