"""Flatten the nested web-analytics export. Duplicate rows are preserved and string values are left unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse import schemas
from funnelhouse.functions.events import is_order, get_event_parameter
from funnelhouse.functions.times import parse_date
from funnelhouse.operators.parsing import where_parsed
from funnelhouse.sources.web_export import SHARD, is_final

# Output column -> traffic_source field. A null field falls back to the event parameter with the column's name.
ORIGIN_FIELDS = {"source": "source", "medium": "medium", "campaign": "name"}

# Event parameters whose string values are extracted into columns of the same name.
TEXT_PARAMETERS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "transaction_id",
    "currency",
)


def _flat_columns() -> list[Column | str]:
    """Return the select list for the events table, leaving ``event_date`` as a string."""
    columns = {name: get_event_parameter(name) for name in TEXT_PARAMETERS}
    columns |= {
        name: F.coalesce(f"traffic_source.{field}", get_event_parameter(name))
        for name, field in ORIGIN_FIELDS.items()
    }
    columns["value"] = F.coalesce(
        get_event_parameter("value", "double_value"),
        get_event_parameter("value", "int_value").cast("double"),
    )
    columns["event_ts"] = F.timestamp_micros("event_timestamp")
    return [
        columns[name].alias(name) if name in columns else name
        for name in StructType.fromDDL(schemas.EVENTS).names
    ]


def flatten_rows(export: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Flatten rows with a parseable date from any shard; ``keep`` lists extra columns to select."""
    return where_parsed(
        export.select(*_flat_columns(), *keep),
        "event_date",
        parse_date(F.col("event_date")),
    )


def flatten_events(export: DataFrame) -> DataFrame:
    """Build the events table from rows in final shards that have a parseable date."""
    return flatten_rows(export.filter(is_final()))


def flatten_with_rejects(export: DataFrame) -> DataFrame:
    """Flatten all rows in final shards, so a single pass can feed both the events table and the quarantine.

    Rows without a parseable date get a null ``event_date`` and a ``rejected`` struct with the raw record and reason.
    """
    reason = (
        F.when(F.isnull("event_date"), "missing_date")
        .otherwise("unreadable_date")
        .alias("reason")
    )
    rejected_record = F.struct(*StructType.fromDDL(schemas.WEB_EXPORT).names, reason)
    parsed = export.filter(is_final()).withColumn(
        "_date", parse_date(F.col("event_date"))
    )
    flattened = parsed.select(
        *_flat_columns(),
        SHARD,
        "_date",
        F.when(F.isnull("_date"), rejected_record).alias("rejected"),
    )
    return flattened.withColumn("event_date", F.col("_date")).drop("_date")


def accepted_events(flattened: DataFrame) -> DataFrame:
    return flattened.filter(F.isnotnull("event_date")).drop("rejected")


def rejected_events(flattened: DataFrame) -> DataFrame:
    return flattened.filter(F.isnull("event_date")).select("rejected.*")


def purchases(events: DataFrame) -> DataFrame:
    """Return the order events for the purchases table, without deduplicating orders."""
    return events.filter(is_order())
