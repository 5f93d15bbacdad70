"""Apply right-to-erasure requests to every table in a warehouse.

A run first resolves the identifiers to erase and persists that plan, because erasure destroys the links needed to
resolve them. It then rewrites the affected partitions in place. Every identifier is hashed before it is persisted,
so neither the plan nor the scratch tables contain a plaintext copy of the erased data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions import contacts
from funnelhouse.functions.events import VISITOR_ID, get_event_parameter
from funnelhouse.functions.numbers import total
from funnelhouse.functions.times import parse_timestamp, utc_date
from funnelhouse.identity.people import (
    CONTACT_KEY_COLUMNS,
    MAX_KEY_DEGREE,
    find_placeholder_keys,
)
from funnelhouse.inputs import ENROLMENTS, LEADS
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.sieve import build_bloom_filter, with_bloom_match
from funnelhouse.operators.skew import adaptive_join, fits_broadcast
from funnelhouse.plans import views
from funnelhouse.plans.control import RETRY_DELAY, Run, only_active_run
from funnelhouse.plans.warehouse import Warehouse, with_ingestion_ts
from funnelhouse.session import in_parallel, materialise
from funnelhouse.sources.storage import Folder
from funnelhouse.sources.tables import (
    PartitionedTable,
    collect_partition_values,
    read_table,
    write_table,
)
from funnelhouse.web.funnel import channel_funnel, funnel_input

ACCOUNT_ID = "user_id"

_LAYERS = ("landing", "raw", "clean", "quarantine", "derived")


@dataclass(frozen=True)
class _ErasurePlan:
    """The hashed ``ids`` to erase.

    If there are too many to broadcast, ``sieve`` holds a Bloom filter that avoids shuffling most rows.
    """

    ids: DataFrame
    sieve: DataFrame | None = None


def erase(
    warehouse: Warehouse,
    requests: DataFrame,
    run_date: date,
    extra_table_paths: Sequence[str] = (),
    resume: bool = True,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Apply the erasure ``requests`` that are due; return ``erased_rows`` and ``rows_left`` per main table and date.

    A data subject is identified by the e-mail and phone on a request and all contact keys transitively linked to
    them through CRM rows, excluding placeholders. Their CRM rows are deleted. Web rows are retained, but their
    account and browser ids are set to null if they reference one of the subject's orders, or an account or browser
    that placed one. A browser that someone else has signed in on is not attributed to the subject.

    This covers every table in the warehouse's layers and at ``extra_table_paths``. The funnel and materialised
    views are recomputed. Rerunning with the same date and requests resumes the previous run. The data must also be
    erased upstream, or the next load reingests the rows; use ``resume=False`` to erase them again.
    """
    spark = warehouse.spark
    due_requests = requests.filter(
        F.isnull("requested_at") | (utc_date("requested_at") <= run_date)
    ).select("email", "celular")
    (digest,) = (
        due_requests.distinct()
        .agg(F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("email", "celular")))))
        .first()
    )
    run_name = f"erasure/{run_date}_{digest}"
    plan_path, counts_path = (
        f"{warehouse.runs_path}/{run_name}/{subdir}" for subdir in ("plan", "tally")
    )

    with only_active_run(warehouse):
        run = Run(warehouse, run_name, resume, retry_delay)
        tables = _get_pii_tables(warehouse, extra_table_paths)
        run.step(
            "plan",
            lambda: write_table(
                _resolve_ids_to_erase(warehouse, due_requests, tables), plan_path
            ),
        )
        plan = _build_erasure_plan(read_table(spark, plan_path))
        run.step(
            "tally",
            lambda: write_table(_count_rows_per_date(warehouse, plan), counts_path),
        )
        in_parallel(
            spark,
            *(
                partial(run.attempt, table.path, _rewrite, table, plan)
                for table in tables
            ),
        )
        erased = read_table(spark, counts_path)
        run.step("aggregates", _recompute_aggregates, warehouse, erased, run_date)

    metrics = {"erased_rows": erased, "rows_left": _count_rows_per_date(warehouse)}
    erased_counts, remaining_counts = (
        counts.withColumnRenamed("count", metric) for metric, counts in metrics.items()
    )
    grouped = erased_counts.unionByName(
        remaining_counts, allowMissingColumns=True
    ).groupBy("table_name", "data_date")
    return grouped.agg(*(total(metric).alias(metric) for metric in metrics))


def _get_pii_tables(
    warehouse: Warehouse, extra_table_paths: Sequence[str]
) -> list[PartitionedTable]:
    root = Folder(warehouse.spark, warehouse.root)
    paths = [
        f"{warehouse.root}/{layer}/{name}"
        for layer in _LAYERS
        for name in root.names(layer)
    ]
    tables = {
        path: PartitionedTable.found_at(warehouse.spark, path)
        for path in (*paths, *extra_table_paths)
    }
    if missing_paths := [path for path in extra_table_paths if tables[path] is None]:
        raise ValueError(
            f"there is no table to erase from at {', '.join(missing_paths)}"
        )
    options = {table.path: table.options for table in warehouse.clean_tables().values()}
    pii_tables = (
        table
        for table in tables.values()
        if table and _identifier_hashes(table.read([]))
    )
    return [replace(table, options=options.get(table.path, {})) for table in pii_tables]


def _identifier_hashes(rows: DataFrame) -> dict[str, Column]:
    """Return a hash expression for each identifier type in ``rows``, using its first available source column."""
    email_fields = contacts.email_columns(F.col("email"))
    sources = {
        "email_key": {
            "email": F.when(email_fields["email_is_valid"], email_fields["email_hash"]),
            "email_normalized": F.sha2(contacts.valid_email(), 256),
            "best_email": F.sha2("best_email", 256),
            "email_hash": contacts.null_if_empty_hash("email_hash"),
        },
        "phone_key": {
            "celular": contacts.phone_columns(F.col("celular"))["phone_e164"],
            "phone_e164": F.col("phone_e164"),
            "best_phone": F.col("best_phone"),
        },
        "order": {
            "businesskey": F.col("businesskey").cast("string"),
            "business_key": F.col("business_key"),
            "transaction_id": F.col("transaction_id"),
            "event_params": get_event_parameter("transaction_id"),
        },
        "account": {ACCOUNT_ID: F.col(ACCOUNT_ID)},
        "browser": {VISITOR_ID: F.col(VISITOR_ID)},
    }
    available = {
        kind: [expr for name, expr in candidates.items() if name in rows.columns]
        for kind, candidates in sources.items()
    }
    return {
        kind: F.unhex(F.sha2(F.concat(F.lit(kind), exprs[0]), 256))
        for kind, exprs in available.items()
        if exprs
    }


def _select_identifiers(rows: DataFrame) -> DataFrame:
    return rows.select(
        [expr.alias(kind) for kind, expr in _identifier_hashes(rows).items()]
    )


def _resolve_ids_to_erase(
    warehouse: Warehouse, due_requests: DataFrame, tables: list[PartitionedTable]
) -> DataFrame:
    """Return the hashed contact keys and order, account and browser ids to erase, in a single ``id`` column."""
    keys = materialise(
        _resolve_contact_keys_to_erase(warehouse, due_requests), "erased-keys"
    )
    enrolment_dfs = [
        rows
        for rows in (table.read() for table in tables)
        if {"order", *CONTACT_KEY_COLUMNS} <= set(_identifier_hashes(rows))
    ]
    order_dfs = [
        _select_identifiers(_with_erased_flag(rows, keys).filter("_erased")).select(
            "order"
        )
        for rows in enrolment_dfs
    ]
    orders = materialise(
        reduce(DataFrame.union, order_dfs, keys.limit(0)).dropna().distinct(),
        "erased-orders",
    )

    events = _select_identifiers(warehouse.events.read())
    buyers = (
        _join_on_values(events.dropna(subset="order"), "order", orders)
        .select("account", "browser")
        .distinct()
    )
    buyers = materialise(buyers, "erased-buyers")
    accounts, browsers = (
        buyers.select(kind).dropna().distinct() for kind in ("account", "browser")
    )
    sign_ins = events.select("account", "browser").dropna().distinct()
    shared_browsers = (
        _join_on_values(sign_ins, "account", accounts, "left_anti")
        .select("browser")
        .distinct()
    )
    return (
        keys.union(orders)
        .union(accounts)
        .union(_join_on_values(browsers, "browser", shared_browsers, "left_anti"))
    )


def _resolve_contact_keys_to_erase(
    warehouse: Warehouse, due_requests: DataFrame
) -> DataFrame:
    leads, enrolments = (
        _select_identifiers(table.read()).select(*CONTACT_KEY_COLUMNS)
        for table in (warehouse.leads, warehouse.enrolments)
    )
    edges = materialise(leads.union(enrolments).dropna().distinct(), "hashed-links")
    placeholders = find_placeholder_keys(edges, MAX_KEY_DEGREE).select("key")
    for key in CONTACT_KEY_COLUMNS:
        edges = _join_on_values(edges, key, placeholders, "left_anti")
    components = connected_components(edges.toDF("a", "b"))

    requested_keys = (
        _select_identifiers(due_requests)
        .select(F.explode(F.array(*CONTACT_KEY_COLUMNS)).alias("id"))
        .dropna()
        .distinct()
    )
    requested_keys = _join_on_values(requested_keys, "id", placeholders, "left_anti")
    matched_components = (
        _join_on_values(components, "node", requested_keys)
        .select("component")
        .distinct()
    )
    return requested_keys.union(
        _join_on_values(components, "component", matched_components).select("node")
    ).distinct()


def _join_on_values(
    rows: DataFrame, join_key: str, values: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return adaptive_join(rows, values.toDF(join_key), [join_key], how)


def _build_erasure_plan(ids: DataFrame) -> _ErasurePlan:
    if fits_broadcast(ids):
        return _ErasurePlan(F.broadcast(ids))
    return _ErasurePlan(
        ids, materialise(build_bloom_filter(ids, "id"), "erasure-sieve")
    )


def _erasure_match_keys(rows: DataFrame) -> dict[str, Column]:
    """Return the identifier hashes to match against the erasure plan.

    Tables with both contact keys are matched on those alone, since an order id can be reused.
    """
    identifiers = _identifier_hashes(rows)
    return (
        {kind: identifiers[kind] for kind in CONTACT_KEY_COLUMNS}
        if set(CONTACT_KEY_COLUMNS) <= set(identifiers)
        else identifiers
    )


def _filter_erasure_candidates(
    rows: DataFrame, plan: _ErasurePlan, suspected: bool = True
) -> DataFrame:
    """Return the rows that may match ``plan``, or the remaining rows if ``suspected`` is false."""
    if plan.sieve is None:
        return rows.filter(F.lit(suspected))
    flagged = with_bloom_match(
        rows, _erasure_match_keys(rows).values(), plan.sieve, "_suspected"
    )
    return flagged.filter(F.col("_suspected") == suspected).drop("_suspected")


def _with_erased_flag(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add an ``_erased`` flag that is true if any of the row's match keys is in ``ids``."""
    match_keys = _erasure_match_keys(rows)
    columns = rows.columns
    for kind, identifier in match_keys.items():
        lookup = ids.select(
            F.col("id").alias(f"_{kind}"), F.lit(True).alias(f"_erased_{kind}")
        )
        rows = adaptive_join(
            rows.withColumn(f"_{kind}", identifier), lookup, [f"_{kind}"], "left"
        )
    return rows.select(
        *columns,
        F.coalesce(*(f"_erased_{kind}" for kind in match_keys), F.lit(False)).alias(
            "_erased"
        ),
    )


def _rewrite(table: PartitionedTable, plan: _ErasurePlan) -> None:
    """Apply ``plan`` to ``table``, overwriting only the partitions that change, so a rerun writes nothing.

    Rows are read from their partition's files and written without a shuffle, unless a lookup join has shuffled them.
    """
    flagged = _with_erased_flag(
        _filter_erasure_candidates(table.read(), plan), plan.ids
    )
    columns_to_null = [
        name for name in (ACCOUNT_ID, VISITOR_ID) if name in flagged.columns
    ]
    needs_rewrite = (
        F.col("_erased") & F.isnotnull(F.coalesce(*columns_to_null))
        if columns_to_null
        else F.col("_erased")
    )
    if partitions := collect_partition_values(
        flagged.filter(needs_rewrite), table.partition_column
    ):
        existing_rows = table.read(partitions)
        rows = _with_erased_flag(
            _filter_erasure_candidates(existing_rows, plan), plan.ids
        )
        if plan.sieve is not None:
            non_candidates = _filter_erasure_candidates(
                existing_rows, plan, suspected=False
            ).withColumn("_erased", F.lit(False))
            rows = rows.hint("rebalance", table.partition_column).unionByName(
                non_candidates
            )
        redactions = {
            name: F.when(~F.col("_erased"), F.col(name)) for name in columns_to_null
        }
        table.without_shuffle().replace(
            rows.withColumns(redactions) if redactions else rows.filter("NOT _erased"),
            partitions,
        )


def _count_rows_per_date(
    warehouse: Warehouse, plan: _ErasurePlan | None = None
) -> DataFrame:
    """Count rows per table and date in the raw CRM and clean tables. Given a ``plan``, count only rows it erases."""
    sources = {
        name: (table.read(), F.col(table.partition_column))
        for name, table in warehouse.clean_tables().items()
        if table is not warehouse.channel_funnel
    }
    raw_sources = {
        "raw_leads": (LEADS, "dt_lead"),
        "raw_enrolments": (ENROLMENTS, parse_timestamp(F.col("datainscricao"))),
    }
    for name, (source, timestamp) in raw_sources.items():
        if table := PartitionedTable.found_at(
            warehouse.spark, warehouse.raw_path(source)
        ):
            sources[name] = table.read(), utc_date(timestamp)

    def select_row_dates(name: str, rows: DataFrame, date_column: Column) -> DataFrame:
        rows_to_count = (
            rows
            if plan is None
            else _with_erased_flag(
                _filter_erasure_candidates(rows, plan), plan.ids
            ).filter("_erased")
        )
        return rows_to_count.select(
            F.lit(name).alias("table_name"), date_column.alias("data_date")
        )

    row_dates = reduce(
        DataFrame.union,
        (select_row_dates(name, *table) for name, table in sources.items()),
    )
    return row_dates.groupBy("table_name", "data_date").count()


def _recompute_aggregates(
    warehouse: Warehouse, erased: DataFrame, run_date: date
) -> None:
    affected_dates = collect_partition_values(
        erased.filter("table_name IN ('events', 'purchases')"), "data_date"
    )
    if dates := warehouse.channel_funnel.stored_partitions(affected_dates):
        funnel_rows = funnel_input(
            warehouse.events.read(dates), warehouse.purchases.read(dates)
        )
        warehouse.channel_funnel.replace(
            with_ingestion_ts(channel_funnel(funnel_rows)), dates
        )
    if Folder(warehouse.spark, warehouse.root).exists("delivery"):
        views.store_views(warehouse, run_date)
