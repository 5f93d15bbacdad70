"""Orchestration of the daily run and catch-up of missed runs."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from funnelhouse import schemas
from funnelhouse.inputs import ENROLMENTS, EXPORT, LEADS, Inputs
from funnelhouse.periods import Period
from funnelhouse.plans import loads, views
from funnelhouse.plans.control import RETRY_DELAY, Run, only_active_run
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.session import in_parallel
from funnelhouse.sources.snapshots import (
    CHUNK_ROWS,
    Connection,
    ParquetConnection,
    extract_snapshot,
    load_raw_table,
    read_raw_table,
)
from funnelhouse.sources.storage import Folder


@dataclass(frozen=True)
class CrmQuery:
    """Snapshot extraction settings for one CRM table."""

    connection: Connection
    query: str
    chunk_rows: int = CHUNK_ROWS


@dataclass(frozen=True)
class Sources:
    """Input sources for a daily run."""

    enrolments: CrmQuery
    leads: CrmQuery
    export_path: str

    @classmethod
    def from_folder(cls, inputs: Inputs) -> "Sources":
        enrolments, leads = (
            CrmQuery(
                ParquetConnection({table: inputs.path(table)}), f"SELECT * FROM {table}"
            )
            for table in (ENROLMENTS, LEADS)
        )
        return cls(enrolments, leads, inputs.path(EXPORT))


def run_daily(
    warehouse: Warehouse,
    sources: Sources,
    run_date: date,
    resume: bool = False,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Snapshot the CRM, reload the recent partitions of the five tables, and publish the three views.

    The CRM and web tables are independent and load in parallel. In each branch, a step starts once its
    inputs are loaded, and a step that fails twice blocks its downstream steps; the error is raised after the
    other branch finishes. Every step is idempotent, so a plain rerun recovers from an interrupted run.
    ``resume`` only avoids repeating the completed steps.
    """
    with only_active_run(warehouse):
        run = Run(warehouse, f"daily/{run_date}", resume, retry_delay)

        def load_crm_tables() -> None:
            load = partial(_load_crm_table, run, warehouse, run_date)
            in_parallel(
                warehouse.spark,
                lambda: load(
                    ENROLMENTS,
                    sources.enrolments,
                    schemas.RAW_ENROLMENTS,
                    loads.load_enrolments,
                ),
                lambda: load(LEADS, sources.leads, schemas.RAW_LEADS, loads.load_leads),
            )

        in_parallel(
            warehouse.spark,
            lambda: _load_web_tables(run, warehouse, sources.export_path, run_date),
            load_crm_tables,
        )
        run.attempt("views", views.publish, warehouse, run_date)


def catch_up(
    warehouse: Warehouse,
    export_path: str,
    first_run_date: date,
    last_run_date: date,
    resume: bool = True,
    retry_delay: timedelta = RETRY_DELAY,
    runs_per_pass: int = 7,
) -> None:
    """Run the web loads for each run date in order, as if each had run on schedule.

    Consecutive runs overwrite mostly the same partitions, so up to ``runs_per_pass`` are batched into one pass
    that reads each shard and writes each partition once.

    The warehouse records every completed run date, including daily runs. These are skipped regardless of the range
    they ran in, and earlier run dates do not overwrite their partitions. ``resume=False`` reprocesses the full range.
    """
    if first_run_date > last_run_date:
        raise ValueError(
            f"the first run date, {first_run_date}, is after the last, {last_run_date}"
        )
    with only_active_run(warehouse):
        requested_dates, finished_dates = Period(
            first_run_date, last_run_date
        ), finished_run_dates(warehouse)
        if not resume:
            finished_dates -= set(requested_dates)
        for is_finished, date_group in groupby(
            requested_dates, key=finished_dates.__contains__
        ):
            dates = list(date_group)
            for run_dates in (
                [] if is_finished else Period(dates[0], dates[-1]).split(runs_per_pass)
            ):
                later_window_starts = [
                    loads.web_window(day).first
                    for day in finished_dates
                    if day > run_dates.last
                ]
                through = min(
                    [
                        run_dates.last,
                        *(start - timedelta(days=1) for start in later_window_starts),
                    ]
                )
                run = Run(
                    warehouse,
                    f"catch-up/{run_dates.first}_{run_dates.last}",
                    resume,
                    retry_delay,
                )
                _load_web_tables(
                    run,
                    warehouse,
                    export_path,
                    run_dates.last,
                    run_dates.first,
                    through,
                )


def finished_run_dates(warehouse: Warehouse) -> set[date]:
    """Return the run dates for which all three web loads have completed."""
    return {
        date.fromisoformat(name)
        for name in _finished_runs_folder(warehouse).names()
        if name[0].isdigit()
    }


def _finished_runs_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.runs_path}/finished")


def _load_crm_table(
    run: Run,
    warehouse: Warehouse,
    run_date: date,
    name: str,
    source: CrmQuery,
    schema: str,
    load: loads.CrmLoad,
) -> None:
    spark = warehouse.spark
    landing_path = warehouse.landing_path(name)
    raw_path = warehouse.raw_path(name)
    run.step(
        f"{name}_snapshot",
        extract_snapshot,
        spark,
        source.connection,
        source.query,
        landing_path,
        source.chunk_rows,
    )
    run.step(f"{name}_raw", load_raw_table, spark, landing_path, raw_path, schema)
    run.step(
        f"{name}_clean",
        lambda: load(warehouse, read_raw_table(spark, raw_path, schema), run_date),
    )


def _load_web_tables(
    run: Run,
    warehouse: Warehouse,
    export_path: str,
    run_date: date,
    since: date | None = None,
    through: date | None = None,
) -> None:
    run.step(
        "events",
        partial(loads.load_events, through=through),
        warehouse,
        export_path,
        run_date,
        since,
    )
    run.step(
        "purchases",
        partial(loads.load_purchases, through=through),
        warehouse,
        run_date,
        since,
    )
    run.step(
        "channel_funnel",
        partial(loads.load_channel_funnel, through=through),
        warehouse,
        run_date,
        since,
    )
    for finished_date in Period(since or run_date, run_date):
        _finished_runs_folder(warehouse).write_text(str(finished_date), "")
