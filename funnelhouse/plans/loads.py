"""Backfills and daily loads of the five clean tables.

A backfill rebuilds a table for all dates. A daily load overwrites only the most recent date partitions, which
picks up late-arriving and corrected rows and leaves older partitions unchanged. Both are idempotent.

With ``since``, a web load produces in one pass the same result as the sequential runs from that date onward. With
``through``, it skips the partitions after that date, which a later run has already overwritten.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.cleaning.crm import clean_enrolments, clean_leads, rejected_enrolments
from funnelhouse.cleaning.events import (
    accepted_events,
    purchases,
    rejected_events,
    flatten_with_rejects,
)
from funnelhouse.functions.times import parse_compact_date, parse_timestamp, utc_date
from funnelhouse.periods import Period
from funnelhouse.plans.warehouse import Warehouse, with_ingestion_ts
from funnelhouse.session import cached, in_parallel
from funnelhouse.sources.tables import write_table
from funnelhouse.sources.web_export import SHARD, read_export, shard_names
from funnelhouse.web.funnel import channel_funnel, funnel_input

log = logging.getLogger(__name__)

# Number of date partitions a daily load overwrites, including the run date.
CRM_RELOAD_DATES = 4
WEB_RELOAD_DATES = 5

CrmLoad = Callable[[Warehouse, DataFrame, date], object]


def crm_window(run_date: date) -> Period:
    return Period.ending(run_date, CRM_RELOAD_DATES)


def web_window(
    run_date: date, since: date | None = None, through: date | None = None
) -> Period:
    """Return the reload window for ``run_date``, extended to cover the runs from ``since`` onward."""
    return Period(since or run_date, through or run_date).extended_back(
        WEB_RELOAD_DATES - 1
    )


def _is_in_last_reload(run_date: date) -> Column:
    """Check whether an event's shard is read by the last run, up to ``run_date``, that overwrites its partition."""
    last_run_date = F.least(
        F.date_add("event_date", WEB_RELOAD_DATES - 1), F.lit(run_date)
    )
    return F.datediff(last_run_date, parse_compact_date(F.col(SHARD))).between(
        0, WEB_RELOAD_DATES - 1
    )


def _log_rejected_count(rejected_df: DataFrame, record_type: str) -> int:
    count = rejected_df.count()
    log.info("%d %s could not be dated and were quarantined", count, record_type)
    return count


def _quarantine_enrolments(warehouse: Warehouse, raw: DataFrame) -> int:
    return _log_rejected_count(
        write_table(rejected_enrolments(raw), warehouse.rejected_enrolments_path),
        "enrolments",
    )


def _repartition_by_date(raw: DataFrame, timestamp_col: Column) -> DataFrame:
    """Repartition by date so the shuffle happens before cleaning makes the rows several times wider."""
    return (
        raw.withColumn("_date", utc_date(timestamp_col))
        .hint("rebalance", "_date")
        .drop("_date")
    )


def backfill_enrolments(warehouse: Warehouse, raw: DataFrame) -> None:
    repartitioned_df = _repartition_by_date(
        raw, parse_timestamp(F.col("datainscricao"))
    )
    in_parallel(
        warehouse.spark,
        lambda: warehouse.enrolments.without_shuffle().overwrite(
            with_ingestion_ts(clean_enrolments(repartitioned_df))
        ),
        lambda: _quarantine_enrolments(warehouse, raw),
    )


def load_enrolments(warehouse: Warehouse, raw: DataFrame, run_date: date) -> int:
    """Reload the window from a full snapshot and return the number of snapshot rows without a valid timestamp."""
    _, rejected_count = in_parallel(
        warehouse.spark,
        lambda: warehouse.enrolments.replace(
            with_ingestion_ts(clean_enrolments(raw)), crm_window(run_date)
        ),
        lambda: _quarantine_enrolments(warehouse, raw),
    )
    return rejected_count


def backfill_leads(warehouse: Warehouse, raw: DataFrame) -> None:
    warehouse.leads.without_shuffle().overwrite(
        with_ingestion_ts(clean_leads(_repartition_by_date(raw, F.col("dt_lead"))))
    )


def load_leads(warehouse: Warehouse, raw: DataFrame, run_date: date) -> None:
    """Reload the window from a full snapshot."""
    window = crm_window(run_date)
    warehouse.leads.replace(
        with_ingestion_ts(clean_leads(raw.filter(window.contains_instant("dt_lead")))),
        window,
    )


def backfill_events(warehouse: Warehouse, export_path: str) -> None:
    """Rebuild the events table without a shuffle, since each shard spans only a few dates."""
    with cached(
        flatten_with_rejects(read_export(warehouse.spark, export_path))
    ) as flattened_df:
        warehouse.events.without_shuffle().overwrite(
            with_ingestion_ts(accepted_events(flattened_df))
        )
        warehouse.rejected_events.overwrite(rejected_events(flattened_df))


def load_events(
    warehouse: Warehouse,
    export_path: str,
    run_date: date,
    since: date | None = None,
    through: date | None = None,
) -> int:
    """Reload the window in a single scan of its shards and return the number of rows without a valid date."""
    shard_dates = web_window(run_date, since)
    with cached(
        flatten_with_rejects(read_export(warehouse.spark, export_path, shard_dates))
    ) as flattened_df:
        events = accepted_events(flattened_df).filter(
            _is_in_last_reload(run_date) if since else F.lit(True)
        )
        warehouse.events.replace(
            with_ingestion_ts(events), web_window(run_date, since, through)
        )
        warehouse.rejected_events.replace(
            rejected_events(flattened_df), shard_names(shard_dates)
        )
    return _log_rejected_count(
        warehouse.rejected_events.read(shard_names(shard_dates)), "events"
    )


def backfill_purchases(warehouse: Warehouse, events: DataFrame) -> None:
    warehouse.purchases.overwrite(with_ingestion_ts(purchases(events)))


def load_purchases(
    warehouse: Warehouse,
    run_date: date,
    since: date | None = None,
    through: date | None = None,
) -> None:
    """Reload the window from the events table."""
    window = web_window(run_date, since, through)
    warehouse.purchases.replace(
        with_ingestion_ts(purchases(warehouse.events.read(window))), window
    )


def backfill_channel_funnel(warehouse: Warehouse, events: DataFrame) -> None:
    warehouse.channel_funnel.overwrite(with_ingestion_ts(channel_funnel(events)))


def load_channel_funnel(
    warehouse: Warehouse,
    run_date: date,
    since: date | None = None,
    through: date | None = None,
) -> None:
    """Recompute the window from the events and purchases tables."""
    window = web_window(run_date, since, through)
    funnel_events = funnel_input(
        warehouse.events.read(window), warehouse.purchases.read(window)
    )
    warehouse.channel_funnel.replace(
        with_ingestion_ts(channel_funnel(funnel_events)), window
    )


def backfill_web_tables(warehouse: Warehouse, export_path: str) -> None:
    """Rebuild the events table, then the purchases and funnel tables derived from it."""
    backfill_events(warehouse, export_path)
    events = warehouse.events.read()
    in_parallel(
        warehouse.spark,
        lambda: backfill_purchases(warehouse, events),
        lambda: backfill_channel_funnel(warehouse, events),
    )


def backfill_all(
    warehouse: Warehouse,
    raw_enrolments: DataFrame,
    raw_leads: DataFrame,
    export_path: str,
) -> None:
    in_parallel(
        warehouse.spark,
        lambda: backfill_web_tables(warehouse, export_path),
        lambda: backfill_leads(warehouse, raw_leads),
        lambda: backfill_enrolments(warehouse, raw_enrolments),
    )
