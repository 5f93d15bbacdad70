"""Lead reports: conversion metrics, unconverted audiences and touches before enrolment."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import null_if_empty_hash
from funnelhouse.functions.numbers import safe_divide, total
from funnelhouse.functions.times import DAY, to_micros, utc_date
from funnelhouse.operators.skew import group_join, lookup_join
from funnelhouse.operators.timeline import with_running_aggregates

AUDIENCE_LOOK_BACK = timedelta(days=90)


def addressable_touches(leads: DataFrame, as_of: date) -> DataFrame:
    """Return the touches up to ``as_of`` that have a valid e-mail. Each distinct address is one lead."""
    return leads.filter((F.col("dt_lead_dt") <= as_of) & F.col("email_is_valid"))


def compute_lead_conversions(
    enrolments: DataFrame, leads: DataFrame, as_of: date
) -> DataFrame:
    """Return each lead's ``first_touch_ts`` and ``converted_ts``, its first enrolment at or after that touch."""
    first_touches = (
        addressable_touches(leads, as_of)
        .groupBy("email_normalized")
        .agg(F.min("dt_lead").alias("first_touch_ts"))
    )
    return with_conversions(first_touches, enrolments, as_of)


def with_conversions(
    first_touches: DataFrame, enrolments: DataFrame, as_of: date
) -> DataFrame:
    """Add ``converted_ts`` to a table with one ``first_touch_ts`` per ``email_normalized``."""
    applications = enrolments.filter(F.col("inscricao_dt") <= as_of).select(
        "email_normalized", "inscricao_ts"
    )
    converted_ts = F.min(
        F.when(F.col("inscricao_ts") >= F.col("first_touch_ts"), F.col("inscricao_ts"))
    )
    return group_join(
        first_touches,
        applications.distinct(),
        ["email_normalized"],
        converted_ts.alias("converted_ts"),
    )


def converted_within(days: int) -> Column:
    elapsed_micros = F.unix_micros("converted_ts") - F.unix_micros("first_touch_ts")
    return F.coalesce(elapsed_micros <= days * DAY, F.lit(False))


def cohort_conversion(lead_conversions: DataFrame) -> DataFrame:
    """Count conversions within 7, 30 and 90 days, and overall, for each monthly first-touch cohort."""
    return (
        lead_conversions.groupBy(
            F.trunc(utc_date("first_touch_ts"), "month").alias("cohort_month")
        )
        .agg(
            F.count("*").alias("leads"),
            *[
                F.count_if(converted_within(days)).alias(f"converted_{days}d")
                for days in (7, 30, 90)
            ],
            F.count("converted_ts").alias("converted_ever"),
        )
        .withColumn("rate_30d", safe_divide("converted_30d", "leads"))
    )


def survival_curve(lead_conversions: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of leads not yet enrolled, by days since first touch.

    A lead that has not enrolled is censored at ``as_of``. The unpartitioned windows process only one row
    per duration.
    """
    end_date = F.coalesce(utc_date("converted_ts"), F.lit(as_of))
    at_risk = F.sum(F.col("converted") + F.col("censored")).over(
        Window.orderBy(F.desc("duration_days"))
    )
    return (
        lead_conversions.groupBy(
            F.datediff(end_date, utc_date("first_touch_ts")).alias("duration_days")
        )
        .agg(
            F.count("converted_ts").alias("converted"),
            F.count_if(F.isnull("converted_ts")).alias("censored"),
        )
        .select("duration_days", at_risk.alias("at_risk"), "converted", "censored")
        .withColumn(
            "survival",
            F.product(1 - safe_divide("converted", "at_risk")).over(
                Window.orderBy("duration_days")
            ),
        )
    )


def unconverted_audience(
    enrolments: DataFrame, leads: DataFrame, as_of: date
) -> DataFrame:
    """Return recently active leads with no enrolment under their e-mail or any phone, identified only by hash."""
    touches = addressable_touches(leads, as_of)
    enrolled = enrolments.filter(F.col("inscricao_dt") <= as_of)
    enrolled_phones = enrolled.select("phone_e164").dropna().distinct()
    phone_matches = lookup_join(
        touches.select("email_hash", "phone_e164").distinct(),
        enrolled_phones,
        ["phone_e164"],
    )
    excluded_emails = (
        phone_matches.select("email_hash")
        .union(enrolled.select("email_hash"))
        .distinct()
    )
    return (
        touches.groupBy("email_hash")
        .agg(
            F.max("dt_lead").alias("last_touch_ts"),
            F.count_distinct("dt_lead").alias("touches"),
        )
        .filter(utc_date("last_touch_ts") >= as_of - AUDIENCE_LOOK_BACK)
        .join(excluded_emails, "email_hash", "left_anti")
    )


def summarise_prior_touches(
    enrolments: DataFrame, leads: DataFrame, look_back: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return each enrolment's prior touch count, in total and within ``look_back``, and its last touch time.

    Touches match on e-mail or phone. To avoid a pairwise join, running counts are computed per e-mail, per
    phone and per (e-mail, phone) pair, then combined by inclusion-exclusion: e-mail + phone - both. Each
    count is read at the enrolment time and just before the look-back window starts.
    """
    enrolment_columns = ("business_key", "inscricao_ts", "email_hash", "phone_hash")
    email = F.unhex(null_if_empty_hash("email_hash"))
    phone = F.unhex(null_if_empty_hash("phone_hash"))
    keys = F.stack(
        F.lit(3),
        F.lit("email"),
        email,
        F.lit("phone"),
        phone,
        F.lit("both"),
        F.concat(email, phone),
    )
    keys = keys.alias("kind", "key")

    touches = (
        leads.select("email_hash", "phone_hash", "dt_lead")
        .distinct()
        .select(
            keys,
            F.unix_micros("dt_lead").alias("at"),
            F.lit(1).alias("seen"),
            "dt_lead",
        )
    )
    enrolled_at = F.unix_micros("inscricao_ts")
    probe_times = F.stack(
        F.lit(2),
        enrolled_at,
        F.lit(True),
        enrolled_at - to_micros(look_back) - 1,
        F.lit(False),
    ).alias("at", "is_now")
    applications = enrolments.select(*enrolment_columns).distinct()
    probes = applications.select("*", keys).select("*", probe_times)

    timeline = touches.unionByName(probes, allowMissingColumns=True).filter(
        F.col("key").isNotNull()
    )
    running_counts = with_running_aggregates(
        timeline, ["kind", "key"], "at", {"seen": F.sum, "dt_lead": F.max}
    )
    signed_count = F.when(F.col("kind") == "both", -F.col("seen")).otherwise(
        F.col("seen")
    )
    return (
        running_counts.filter(F.col("is_now").isNotNull())
        .unionByName(applications, allowMissingColumns=True)
        .groupBy(*enrolment_columns)
        .agg(
            total(F.when(F.col("is_now"), signed_count)).alias("touches"),
            total(F.when(F.col("is_now"), signed_count).otherwise(-signed_count)).alias(
                f"touches_{look_back.days}d"
            ),
            F.max("dt_lead").alias("last_touch_ts"),
        )
    )
