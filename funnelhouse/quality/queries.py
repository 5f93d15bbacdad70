"""Predefined data quality queries over an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.cleaning.crm import rejected_enrolments
from funnelhouse.cleaning.events import flatten_events
from funnelhouse.inputs import Inputs
from funnelhouse.operators.reload import replace_period
from funnelhouse.periods import DEFAULT_RUN_DATE
from funnelhouse.plans.loads import crm_window, web_window
from funnelhouse.quality import changes, contacts, export
from funnelhouse.web.funnel import channel_funnel


def crm_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolments inserted, deleted or updated since yesterday's snapshot.

    The result has one row per changed business key, with removed and added row counts and the changed columns.
    """
    inputs = Inputs(spark, data_dir)
    return changes.snapshot_diff(
        inputs.previous.raw_enrolments(), inputs.raw_enrolments(), "businesskey"
    )


def reload_window_drift(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dates where the CRM tables remain out of sync with the source after today's load.

    Changes older than the reload window are never loaded. Growing counts indicate that a backfill is needed.
    """
    inputs = Inputs(spark, data_dir)

    def compute_drift(
        name: str, existing: DataFrame, source: DataFrame, date_column: str
    ) -> DataFrame:
        reloaded = replace_period(existing, source, date_column, crm_window(run_date))
        return changes.table_drift(reloaded, source, date_column).select(
            F.lit(name).alias("table_name"), "*"
        )

    enrolments = compute_drift(
        "enrolments", inputs.previous.enrolments(), inputs.enrolments(), "inscricao_dt"
    )
    return enrolments.unionByName(
        compute_drift("leads", inputs.previous.leads(), inputs.leads(), "dt_lead_dt")
    )


def funnel_restatement(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the published channel metrics restated by today's load. Only the reload window needs comparing.

    The result has before and after values per date and channel, to explain differences from yesterday's dashboard.
    """
    inputs = Inputs(spark, data_dir)
    window = web_window(run_date)
    before = channel_funnel(
        inputs.previous.events().filter(window.contains("event_date"))
    )
    after = channel_funnel(
        flatten_events(inputs.export(window)).filter(window.contains("event_date"))
    )
    return changes.restated_metrics(before, after)


def ga_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates, duplicates and late-arriving rows per export shard.

    This detects a faulty export on the day it arrives. Intraday shards are included.
    """
    return export.shard_audit(Inputs(spark, data_dir).export())


def reload_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and purchases missed at each reload window length, to help size the window."""
    return export.window_coverage(Inputs(spark, data_dir).export())


def ga_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event's parameters, including their value types and duplicate keys.

    Flattening reads only one field of each key's first entry, so this reveals data lost to a tagging change.
    """
    return export.parameter_profile(Inputs(spark, data_dir).export())


def dropped_purchases_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase events and amounts dropped by the purchases load, by day and reason.

    A purchase is dropped if its event name has the wrong case, or its transaction ID is missing or numeric.
    """
    return export.dropped_purchases(Inputs(spark, data_dir).export())


def contact_quality_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly scorecard of missing and invalid contact details per brand.

    This helps identify forms that accept applicants who cannot be contacted or matched.
    """
    return contacts.contact_quality(Inputs(spark, data_dir).enrolments())


def shared_contact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty and placeholder contact hashes, and count the false matches they cause.

    The result has one row per email or phone hash shared by at least five distinct names.
    """
    inputs = Inputs(spark, data_dir)
    return contacts.shared_keys(inputs.enrolments(), inputs.leads())


def quarantined_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp formats that cause enrolments to be quarantined."""
    return contacts.unparseable_time_patterns(
        rejected_enrolments(Inputs(spark, data_dir).raw_enrolments())
    )
