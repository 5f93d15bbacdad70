"""Column expressions for raw and flattened web events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.text import fingerprint

VISITOR_ID = "user_pseudo_id"

SESSION_START = "session_start"
PAGE_VIEW = "page_view"
ITEM_VIEW = "view_item"
LEAD_FORM = "generate_lead"
CHECKOUT = "begin_checkout"
PURCHASE = "purchase"


def get_event_parameter(key: str, field: str = "string_value") -> Column:
    """Return ``field`` from a raw event's first parameter named ``key``, even if only a later one has a value.

    Looking up by position, rather than with a higher-order function, preserves whole-stage code generation
    and lets the Parquet reader prune unused nested fields.
    """
    position = F.array_position("event_params.key", key).cast("int")
    return F.get(f"event_params.value.{field}", position - 1)


def event_fingerprint() -> Column:
    """Return the SHA-256 of a raw event's full content. Duplicates have the same hash regardless of source shard."""
    return fingerprint(
        "event_date",
        "event_timestamp",
        "event_name",
        VISITOR_ID,
        "user_id",
        "traffic_source",
        "event_params",
    )


def channel() -> Column:
    """Return ``source/medium``, or null if either is null."""
    return F.concat("source", F.lit("/"), "medium")


def has_event_name(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def is_order() -> Column:
    """Check whether the event is a purchase with a non-null order id. An empty string counts as an id."""
    return has_event_name(PURCHASE) & F.col("transaction_id").isNotNull()


def has_visitor() -> Column:
    return F.col(VISITOR_ID).isNotNull()
