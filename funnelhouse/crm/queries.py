"""Predefined CRM reports that read from an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.crm import across_sources, enrolments, first_contact, leads, register
from funnelhouse.inputs import Inputs
from funnelhouse.periods import DEFAULT_RUN_DATE, REPORTING_START, Period
from funnelhouse.session import scratch_folder
from funnelhouse.sources.tables import has_table, write_table
from funnelhouse.web.orders import build_order_ledger


def _load_enrolments_and_leads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.enrolments(), inputs.leads()


def first_contact_per_enrolment(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each recent enrolment's earliest prior touch with the same e-mail or phone.

    These rows feed the lead-time dashboard. Enrolments without a matching touch are excluded.
    """
    return first_contact.first_contacts(
        *_load_enrolments_and_leads(spark, data_dir), as_of
    )


def lead_time_distribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the match rate and exact percentiles of the time from first contact to enrolment, per brand.

    Unlike on the dashboard, a missing e-mail or phone never matches.
    """
    return first_contact.lead_time_distribution(
        *_load_enrolments_and_leads(spark, data_dir), as_of
    )


def lead_time_bias(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure the bias in each brand's dashboard lead time caused by matching on missing contact details."""
    return first_contact.missing_key_bias(
        *_load_enrolments_and_leads(spark, data_dir), as_of
    )


def touches_before_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of touches before each enrolment and the time of the last one.

    Shows how much nurturing an enrolment takes. A touch that matches on both e-mail and phone counts once.
    """
    return leads.summarise_prior_touches(*_load_enrolments_and_leads(spark, data_dir))


def lead_cohort_conversion(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report conversion within 7, 30 and 90 days for each monthly cohort of new leads.

    A lead is a valid e-mail address. Recent cohorts have incomplete conversion windows; see `lead_survival_curve`.
    """
    return leads.cohort_conversion(
        leads.compute_lead_conversions(
            *_load_enrolments_and_leads(spark, data_dir), as_of
        )
    )


def lead_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the share of leads not yet enrolled, by days since first touch.

    Follow-up is no longer worthwhile where the curve flattens. Unconverted leads are censored at ``as_of``.
    """
    return leads.survival_curve(
        leads.compute_lead_conversions(
            *_load_enrolments_and_leads(spark, data_dir), as_of
        ),
        as_of,
    )


def unconverted_lead_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    export_path: str | None = None,
) -> DataFrame:
    """Export a hashed remarketing list of recent leads who have not enrolled, overwriting the previous list.

    The list is shared externally, so it contains no plaintext names, e-mail addresses or phone numbers.
    """
    audience = leads.unconverted_audience(
        *_load_enrolments_and_leads(spark, data_dir), as_of
    )
    return write_table(audience, export_path or scratch_folder(spark, "audience"))


def enrolments_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert today's snapshot into the enrolment register and return the result.

    A new register is initialised from yesterday's snapshot. It has one row per business key with its last change.
    Unlike the daily load, this detects updates and deletes on records of any age.
    """
    inputs = Inputs(spark, data_dir)
    path = table_path or scratch_folder(spark, "register")
    if not has_table(spark, path):
        register.merge_snapshot(path, inputs.previous.enrolments())
    return register.merge_snapshot(path, inputs.enrolments())


def enrolments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments by intake, brand, study mode and state, with subtotals.

    ``depth`` identifies the rollup level. Enrolment and applicant counts are recomputed at each level, not summed.
    """
    return enrolments.rollup(Inputs(spark, data_dir).enrolments())


def intake_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's cumulative enrolments within an intake period.

    One row per intake, brand and date, for comparing an ongoing intake with earlier ones.
    """
    return enrolments.enrolment_pacing(Inputs(spark, data_dir).enrolments())


def cross_brand_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants shared by each pair of brands.

    Applicants are identified by tax number. A large overlap means that two brands compete for the same people.
    """
    return enrolments.brand_overlap(Inputs(spark, data_dir).raw_enrolments())


def web_crm_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile web orders with the enrolments recorded in the CRM.

    One row per order id. Unmatched ids indicate tracking loss or applications that never reached the CRM.
    """
    inputs = Inputs(spark, data_dir)
    return across_sources.reconcile_orders(
        build_order_ledger(inputs.events()), inputs.enrolments()
    )


def brand_channel_enrolments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Attribute each brand's enrolments to web channels.

    One row per brand and channel. Enrolments without a web order count as ``(untracked)``.
    """
    inputs = Inputs(spark, data_dir)
    period = Period(REPORTING_START, as_of)
    return across_sources.channels_per_brand(
        build_order_ledger(inputs.events()), inputs.enrolments(), period
    )


def marketing_funnel_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return daily funnel metrics across web and CRM data.

    One row per date with sessions, touches, new leads, orders, enrolments and enrolments per new lead.
    """
    inputs = Inputs(spark, data_dir)
    period = Period(REPORTING_START, as_of)
    return across_sources.daily_overview(
        inputs.events(), inputs.enrolments(), inputs.leads(), period
    )
