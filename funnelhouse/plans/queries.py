"""Entry points that run the warehouse jobs against an input folder.

Each builds its own warehouse in the shared scratch space and returns the resulting data. The daily jobs
start from tables backfilled from the previous day's inputs. Given a warehouse instead of an input folder,
a view job reads that warehouse's tables directly; otherwise it first loads the dates that the view covers.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm.first_contact import ENROLMENT_LOOK_BACK_DAYS, TOUCH_LOOK_BACK_DAYS
from funnelhouse.functions.events import VISITOR_ID
from funnelhouse.functions.numbers import total
from funnelhouse.inputs import EXPORT, Inputs
from funnelhouse.periods import DEFAULT_RUN_DATE, Period
from funnelhouse.plans import daily, drill, loads, refresh_drill, views
from funnelhouse.plans.warehouse import Warehouse, with_ingestion_ts, drop_ingestion_ts
from funnelhouse.session import in_parallel, scratch_folder

# SQL expressions for each view's label, date, volume and key metric.
_KEY_METRICS = {
    views.PAID_CHANNELS_VIEW: (
        "channel",
        "event_dt",
        "sessions",
        "conv_rate_users_30d",
    ),
    views.TOP_CHANNELS_VIEW: (
        "channel",
        "NULL",
        "users",
        "double(replace(conv_rate_users_pct, '%'))",
    ),
    views.LEAD_TIME_VIEW: (
        "brand_name",
        "NULL",
        "converted_leads",
        "avg_hours_lead_to_inscricao",
    ),
}


def _open_inputs_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Warehouse]:
    return Inputs(spark, data_dir), Warehouse(spark, scratch_folder(spark, "warehouse"))


def _prepare_previous_day(
    spark: SparkSession, data_dir: str
) -> tuple[daily.Sources, Warehouse]:
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    prev_inputs = inputs.previous
    loads.backfill_all(
        warehouse,
        prev_inputs.raw_enrolments(),
        prev_inputs.raw_leads(),
        prev_inputs.path(EXPORT),
    )
    return daily.Sources.from_folder(inputs), warehouse


def enrolments_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the enrolments table, quarantining rows without a valid timestamp."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_enrolments(warehouse, inputs.raw_enrolments())
    return drop_ingestion_ts(warehouse.enrolments.read())


def leads_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the lead-touch table.

    One row per form submission. Touches without a timestamp are dropped, and rows are not deduplicated.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_leads(warehouse, inputs.raw_leads())
    return drop_ingestion_ts(warehouse.leads.read())


def ga_events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the events table from all final shards, quarantining rows without a valid date."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_events(warehouse, inputs.path(EXPORT))
    return drop_ingestion_ts(warehouse.events.read())


def ga_purchases_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the purchases table.

    One row per purchase event with a transaction ID, so an order reported twice appears twice.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_purchases(warehouse, inputs.events())
    return drop_ingestion_ts(warehouse.purchases.read())


def channel_funnel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the channel funnel table.

    Contains sessions, users, purchasers, orders and two conversion rates per date and ``source/medium``.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_channel_funnel(warehouse, inputs.events())
    return drop_ingestion_ts(warehouse.channel_funnel.read())


def enrolments_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the enrolments table after reloading its last four date partitions.

    The overlap with earlier runs picks up late-arriving and corrected rows. Older partitions are unchanged.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_enrolments(warehouse, inputs.previous.raw_enrolments())
    loads.load_enrolments(warehouse, inputs.raw_enrolments(), run_date)
    return drop_ingestion_ts(warehouse.enrolments.read())


def leads_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the lead-touch table after reloading its last four date partitions.

    A reloaded partition is cleared if its touches were deleted from the source.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_leads(warehouse, inputs.previous.raw_leads())
    loads.load_leads(warehouse, inputs.raw_leads(), run_date)
    return drop_ingestion_ts(warehouse.leads.read())


def ga_events_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the events table after reloading its last five date partitions.

    Only the shards for those dates are read, so an event that arrives more than four days late is never loaded.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    loads.backfill_events(warehouse, inputs.previous.path(EXPORT))
    loads.load_events(warehouse, inputs.path(EXPORT), run_date)
    return drop_ingestion_ts(warehouse.events.read())


def ga_purchases_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the purchases table after reloading its last five date partitions from the events table."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    in_parallel(
        spark,
        lambda: loads.backfill_purchases(warehouse, inputs.previous.events()),
        lambda: loads.load_events(warehouse, inputs.path(EXPORT), run_date),
    )
    loads.load_purchases(warehouse, run_date)
    return drop_ingestion_ts(warehouse.purchases.read())


def channel_funnel_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the funnel table after recomputing its last five date partitions from the events and purchases tables."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)

    def load_upstream_tables() -> None:
        loads.load_events(warehouse, inputs.path(EXPORT), run_date)
        loads.load_purchases(warehouse, run_date)

    in_parallel(
        spark,
        load_upstream_tables,
        lambda: loads.backfill_channel_funnel(warehouse, inputs.previous.events()),
    )
    loads.load_channel_funnel(warehouse, run_date)
    return drop_ingestion_ts(warehouse.channel_funnel.read())


def paid_channel_conversion_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 30-day conversion rates for high-traffic paid channels.

    One row per date and channel with over 200 sessions; rates on lower-traffic days are mostly noise.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    if not inputs.warehouse:
        loads.backfill_events(warehouse, inputs.path(EXPORT))
        loads.backfill_purchases(warehouse, warehouse.events.read())
    return views.create_temp_view(
        inputs.warehouse or warehouse, views.PAID_CHANNELS_VIEW, DEFAULT_RUN_DATE
    )


def top_channels_view(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top 20 channels by user conversion rate over the last 31 days.

    The rate is a string and is sorted lexicographically, matching the dashboard's existing behaviour.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    if not inputs.warehouse:
        events_in_period = inputs.events().filter(
            views.ranking_period(as_of).contains("event_date")
        )
        loads.backfill_channel_funnel(warehouse, events_in_period)
    return views.create_temp_view(
        inputs.warehouse or warehouse, views.TOP_CHANNELS_VIEW, as_of
    )


def lead_to_enrolment_time_view(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the mean and median hours from first contact to enrolment, per brand and overall.

    Covers enrolments from the last 90 days and indicates how far ahead of an intake campaigns need to start.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    if not inputs.warehouse:
        enrolment_window = Period(as_of, as_of).extended_back(ENROLMENT_LOOK_BACK_DAYS)
        in_parallel(
            spark,
            lambda: warehouse.enrolments.replace(
                with_ingestion_ts(inputs.enrolments()), enrolment_window
            ),
            lambda: warehouse.leads.replace(
                with_ingestion_ts(inputs.leads()),
                enrolment_window.extended_back(TOUCH_LOOK_BACK_DAYS),
            ),
        )
    return views.create_temp_view(
        inputs.warehouse or warehouse, views.LEAD_TIME_VIEW, as_of
    )


def live_dashboard_views(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the views once; return their key metrics before the daily loads and, from a new session, after them.

    This demonstrates that a dashboard picks up new loads and as-of dates without republishing the views.
    """
    sources, warehouse = _prepare_previous_day(spark, data_dir)
    inputs = Inputs(spark, data_dir)

    def read_metrics(session: SparkSession, phase: str) -> DataFrame:
        metric_dfs = [
            views.read_published(session, warehouse, view).selectExpr(
                f"'{phase}'", f"'{view}'", *metric_exprs
            )
            for view, metric_exprs in _KEY_METRICS.items()
        ]
        return reduce(DataFrame.union, metric_dfs).toDF(
            "phase", "view_name", "label", "event_dt", "volume", "figure"
        )

    def load_web_tables() -> None:
        loads.load_events(warehouse, sources.export_path, run_date)
        loads.load_purchases(warehouse, run_date)
        loads.load_channel_funnel(warehouse, run_date)

    metrics_path = scratch_folder(spark, "view-readings")
    views.publish(warehouse, run_date - timedelta(days=1))
    read_metrics(spark, "before").write.parquet(metrics_path)
    in_parallel(
        spark,
        load_web_tables,
        lambda: loads.load_enrolments(warehouse, inputs.raw_enrolments(), run_date),
        lambda: loads.load_leads(warehouse, inputs.raw_leads(), run_date),
    )
    views.set_as_of(warehouse, run_date)
    read_metrics(spark.newSession(), "after").write.mode("append").parquet(metrics_path)
    return spark.read.parquet(metrics_path)


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the extract and three backfills with renamed or missing fields, interrupted writes and reordered columns.

    One row per attempt, with its outcome and the target's resulting counts. Only reordered input may change a target.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    return refresh_drill.simulate_bad_deliveries(warehouse, inputs)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Execute the full daily run and return the row count and one control total for each table and view."""
    sources, warehouse = _prepare_previous_day(spark, data_dir)
    daily.run_daily(warehouse, sources, run_date)

    def summarise(name: str, control_total: Column) -> DataFrame:
        table = warehouse.clean_tables().get(name)
        df = table.read() if table else views.read_published(spark, warehouse, name)
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            control_total.alias("check_total"),
        )

    summary_dfs = [
        summarise("enrolments", F.count_if("email_is_valid")),
        summarise("leads", F.count_distinct("lead_sk")),
        summarise("events", F.count_distinct(VISITOR_ID)),
        summarise("purchases", F.count_distinct("transaction_id")),
        summarise("channel_funnel", total("sessions")),
        summarise(views.PAID_CHANNELS_VIEW, total("orders")),
        summarise(views.TOP_CHANNELS_VIEW, total("purchasers")),
        # Use max to get the all-brands total: a real brand can share its label but cannot exceed its count.
        summarise(views.LEAD_TIME_VIEW, F.max("converted_leads")),
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Interrupt the daily run during its events load, restart it, and return row counts per table and date.

    This tests failure recovery: the counts must match those of an uninterrupted run.
    """
    sources, warehouse = _prepare_previous_day(spark, data_dir)
    drill.simulate_restart(warehouse, sources, run_date)
    date_dfs = [
        table.read().select(
            F.lit(name).alias("table_name"),
            F.col(table.partition_column).alias("data_date"),
        )
        for name, table in warehouse.clean_tables().items()
    ]
    return (
        reduce(DataFrame.unionByName, date_dfs)
        .groupBy("table_name", "data_date")
        .agg(F.count("*").alias("row_count"))
    )


def daily_runs_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_dates: Period = Period.ending(DEFAULT_RUN_DATE, 5),
) -> DataFrame:
    """Run the web loads for several run dates, starting from empty tables, and return the funnel table.

    Unlike a backfill, this excludes events that arrived too late for any of those runs.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir)
    daily.catch_up(warehouse, inputs.path(EXPORT), run_dates.first, run_dates.last)
    return drop_ingestion_ts(warehouse.channel_funnel.read())
