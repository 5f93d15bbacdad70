"""Marketing-funnel warehouse on PySpark. Any scheduler can call these commands; a failure exits non-zero."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from funnelhouse import catalog, schemas
from funnelhouse.identity import erasure
from funnelhouse.inputs import EXPORT, Inputs
from funnelhouse.plans import daily, loads, views
from funnelhouse.plans.control import RETRY_DELAY
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.session import build_session
from funnelhouse.sources.deliveries import read_validated
from funnelhouse.sources.snapshots import CHUNK_ROWS, JdbcConnection, extract_snapshot

# String parsers for optional query parameters, keyed by type annotation.
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    str | None: str,
    int: int,
}


def list_queries(_: Namespace) -> None:
    """List the built-in queries and their parameters."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            parameters = "".join(
                f" [{parameter}]" for parameter in _get_cli_parameters(query)
            )
            print(f"  {name}{parameters}: {query.__doc__.splitlines()[0]}")


def run_query(options: Namespace) -> None:
    """Run a built-in query against an input directory, or a report against a warehouse."""
    query = catalog.get_all_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query named {options.name}; see the list command"
        )
    param_types = _get_cli_parameters(query)
    kwargs = {}
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        if name not in param_types:
            raise SystemExit(
                f"{options.name} has no parameter {name}; it has: {', '.join(param_types) or 'none'}"
            )
        try:
            kwargs[name] = _ARGUMENT_PARSERS[param_types[name]](raw_value)
        except ValueError as error:
            raise SystemExit(f"cannot read {name}: {error}") from None
    _write_or_show(query(build_session(), options.input, **kwargs), options)


def extract(options: Namespace) -> None:
    """Land the result of a database query as a Parquet snapshot, replacing the previous one."""
    row_count = extract_snapshot(
        build_session(),
        options.database,
        options.query,
        options.landing,
        options.chunk_rows,
    )
    print(f"{row_count} rows extracted")


def backfill(options: Namespace) -> None:
    """Rebuild the five tables for all dates."""
    inputs = Inputs(build_session(), options.input)
    loads.backfill_all(
        _build_warehouse(options),
        inputs.raw_enrolments(),
        inputs.raw_leads(),
        inputs.path(EXPORT),
    )


def run_daily(options: Namespace) -> None:
    """Snapshot the CRM and reload the recent dates of the five tables."""
    if options.input:
        sources = daily.Sources.from_folder(Inputs(build_session(), options.input))
    elif options.enrolments_query and options.leads_query and options.export:
        enrolments_query = daily.CrmQuery(options.database, options.enrolments_query)
        sources = daily.Sources(
            enrolments_query,
            daily.CrmQuery(options.database, options.leads_query),
            options.export,
        )
    else:
        raise SystemExit(
            "--database needs --enrolments-query, --leads-query and --export"
        )
    warehouse = _build_warehouse(options)
    daily.run_daily(
        warehouse, sources, options.run_date, options.resume, options.retry_delay
    )
    if options.store_views:
        views.store_views(warehouse, options.run_date)


def catch_up(options: Namespace) -> None:
    """Run the web loads for each incomplete run date in a range."""
    daily.catch_up(
        _build_warehouse(options),
        options.export,
        options.first,
        options.last,
        not options.start_over,
        options.retry_delay,
    )


def erase(options: Namespace) -> None:
    """Apply erasure requests to all warehouse tables and report what was erased."""
    warehouse = _open_existing_warehouse(options)
    requests = read_validated(
        warehouse.spark, options.requests, schemas.ERASURE_REQUESTS
    )
    _write_or_show(
        erasure.erase(
            warehouse, requests, options.run_date, options.also, not options.start_over
        ),
        options,
    )


def run_sql(options: Namespace) -> None:
    """Run a Spark SQL statement against the five tables and the three dashboard views."""
    warehouse = _open_existing_warehouse(options)
    views.register_temp_views(warehouse, options.as_of)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _get_cli_parameters(query: catalog.Query) -> dict[str, type]:
    annotations = inspect.get_annotations(query, eval_str=True)
    return {
        name: annotation
        for name, annotation in annotations.items()
        if annotation in _ARGUMENT_PARSERS
    }


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.views_in)


def _open_existing_warehouse(options: Namespace) -> Warehouse:
    warehouse = _build_warehouse(options)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse at {warehouse.root}")
    return warehouse


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _load_jdbc_connection(path: str) -> JdbcConnection:
    """Load JDBC settings from a JSON file, which keeps credentials out of process lists and scheduler logs."""
    return JdbcConnection(**json.loads(Path(path).read_text(encoding="utf-8")))


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def build_parser() -> ArgumentParser:
    today = datetime.now(UTC).date()
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    input_kwargs = {
        "help": "folder with crm_enrolments.parquet, crm_leads.parquet and ga_events.parquet"
    }
    database_kwargs = {
        "type": _load_jdbc_connection,
        "metavar": "FILE",
        "help": "JSON file with the JDBC url and properties",
    }

    warehouse_parser, retry_parser, output_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_parser.add_argument(
        "--views-in",
        metavar="DATABASE",
        help="catalog database in which the views are published",
    )
    retry_parser.add_argument(
        "--retry-minutes",
        dest="retry_delay",
        type=_parse_minutes,
        default=RETRY_DELAY,
        metavar="N",
    )
    output_parser.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print when there is no --output"
    )

    parser = ArgumentParser(prog="funnelhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", list_queries)

    command = add_command("query", run_query, output_parser)
    command.add_argument("name")
    command.add_argument("--input", required=True, **input_kwargs)
    command.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )

    command = add_command("extract", extract)
    command.add_argument("--database", required=True, **database_kwargs)
    command.add_argument("--query", required=True)
    command.add_argument("--landing", required=True)
    command.add_argument("--chunk-rows", type=int, default=CHUNK_ROWS)

    add_command("backfill", backfill, warehouse_parser).add_argument(
        "--input", required=True, **input_kwargs
    )

    command = add_command("daily", run_daily, warehouse_parser, retry_parser)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", **input_kwargs)
    source_group.add_argument("--database", **database_kwargs)
    for flag in ("--enrolments-query", "--leads-query", "--export"):
        command.add_argument(flag, help="needed with --database")
    command.add_argument(
        "--run-date", default=today, help="default: today in UTC", **date_kwargs
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that this date's last run finished",
    )
    command.add_argument(
        "--store-views",
        action="store_true",
        help="also write the dashboard views as Parquet",
    )

    command = add_command("catch-up", catch_up, warehouse_parser, retry_parser)
    command.add_argument(
        "--export", required=True, help="folder of the web-analytics shards"
    )
    command.add_argument("--first", required=True, **date_kwargs)
    command.add_argument("--last", required=True, **date_kwargs)
    command.add_argument("--start-over", action="store_true")

    command = add_command("erase", erase, warehouse_parser, output_parser)
    command.add_argument(
        "--requests", required=True, help="Parquet table of erasure requests"
    )
    command.add_argument(
        "--run-date", default=today, help="default: today in UTC", **date_kwargs
    )
    command.add_argument(
        "--also",
        action="append",
        default=[],
        metavar="TABLE",
        help="a table outside the warehouse",
    )
    command.add_argument("--start-over", action="store_true")

    command = add_command("sql", run_sql, warehouse_parser, output_parser)
    command.add_argument("statement")
    command.add_argument(
        "--as-of", default=today, help="default: today in UTC", **date_kwargs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    options.action(options)
