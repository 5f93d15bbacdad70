"""First contact per enrolment: the earliest touch at or before it with the same e-mail or phone.

A join on "e-mail OR phone" would compare every enrolment with every touch. Instead, touches are aggregated
to the earliest one per contact key, and each enrolment is equi-joined on its two keys. This is equivalent:
if a key has any touch at or before the enrolment, its earliest touch overall is the first of them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import EMPTY_HASH, brand_label
from funnelhouse.functions.numbers import safe_divide
from funnelhouse.functions.times import seconds_to_hours, seconds_between
from funnelhouse.operators.percentiles import exact_percentiles
from funnelhouse.operators.skew import lookup_join
from funnelhouse.periods import Period

# Look-back windows: enrolments start 90 days before the as-of date, and touches 365 days before that.
ENROLMENT_LOOK_BACK_DAYS = 90
TOUCH_LOOK_BACK_DAYS = 365

ENROLMENT_COLUMNS = ("business_key", "brand_name", "inscricao_ts")
CONTACT_KEY = ("key_kind", "key_hash")
LEAD_TIME_HOURS_COLUMN = "hours_lead_to_inscricao"


def explode_contact_keys() -> Column:
    """Unpivot a cleaned row's e-mail and phone hashes into two rows of ``key_kind`` and ``key_hash``."""
    return F.stack(
        F.lit(2), F.lit("email"), "email_hash", F.lit("phone"), "phone_hash"
    ).alias(*CONTACT_KEY)


def lead_time_seconds() -> Column:
    return seconds_between("first_contact_ts", "inscricao_ts")


def enrolment_period(as_of: date) -> Period:
    return Period(as_of, as_of).extended_back(ENROLMENT_LOOK_BACK_DAYS)


def touch_period(as_of: date) -> Period:
    return enrolment_period(as_of).extended_back(TOUCH_LOOK_BACK_DAYS)


def enrolment_keys(enrolments: DataFrame, as_of: date) -> DataFrame:
    """Return two rows per enrolment in the look-back period, one for each contact key."""
    recent_enrolments = enrolments.filter(
        enrolment_period(as_of).contains("inscricao_dt")
    )
    return recent_enrolments.withColumn("brand_name", brand_label()).select(
        *ENROLMENT_COLUMNS, explode_contact_keys()
    )


def touch_keys(leads: DataFrame, as_of: date) -> DataFrame:
    """Return two rows per touch in the look-back period, one for each contact key, with its ``dt_lead``."""
    return leads.filter(touch_period(as_of).contains("dt_lead_dt")).select(
        explode_contact_keys(), "dt_lead"
    )


def match_first_contacts(keys: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each enrolment with its ``first_contact_ts``, which is null if no touch matches.

    ``keys`` must be deduplicated `enrolment_keys` output, and ``touches`` must have one row per contact key.
    """
    prior_touch_ts = F.when(F.col("dt_lead") <= F.col("inscricao_ts"), F.col("dt_lead"))
    joined = lookup_join(keys, touches, CONTACT_KEY, "left")
    return joined.groupBy(*ENROLMENT_COLUMNS).agg(
        F.min(prior_touch_ts).alias("first_contact_ts")
    )


def matched_with_lead_time(contacts: DataFrame) -> DataFrame:
    matched = contacts.filter(F.col("first_contact_ts").isNotNull())
    return matched.withColumn(
        LEAD_TIME_HOURS_COLUMN, seconds_to_hours(lead_time_seconds())
    )


def _first_touches(leads: DataFrame, as_of: date) -> DataFrame:
    return (
        touch_keys(leads, as_of)
        .groupBy(*CONTACT_KEY)
        .agg(F.min("dt_lead").alias("dt_lead"))
    )


def _enrolments_with_first_contact(
    enrolments: DataFrame, leads: DataFrame, as_of: date, match_missing: bool
) -> DataFrame:
    touches = _first_touches(leads, as_of)
    if not match_missing:
        touches = touches.filter(F.col("key_hash") != EMPTY_HASH)
    return match_first_contacts(enrolment_keys(enrolments, as_of).distinct(), touches)


def first_contacts(
    enrolments: DataFrame, leads: DataFrame, as_of: date, match_missing: bool = True
) -> DataFrame:
    """Return one row per recent enrolment that has a first contact, with the lead time in hours.

    All missing e-mails share one hash and so match each other, as do missing phones. The dashboards are
    defined that way; ``match_missing=False`` excludes those matches.
    """
    return matched_with_lead_time(
        _enrolments_with_first_contact(enrolments, leads, as_of, match_missing)
    )


def lead_time_distribution(
    enrolments: DataFrame, leads: DataFrame, as_of: date
) -> DataFrame:
    """Return the match rate and exact lead-time percentiles per brand, excluding matches on missing keys."""
    percentiles = (25, 50, 75, 90)
    lead_times = _enrolments_with_first_contact(
        enrolments, leads, as_of, match_missing=False
    ).withColumn("wait", lead_time_seconds())
    return exact_percentiles(
        lead_times, ["brand_name"], "wait", percentiles, slice_width=3600
    ).select(
        "brand_name",
        F.col("rows").alias("enrolments"),
        F.col("values").alias("matched"),
        safe_divide("values", "rows").alias("match_rate"),
        *[
            seconds_to_hours(F.col(f"p{percentile}")).alias(f"p{percentile}_hours")
            for percentile in percentiles
        ],
    )


def missing_key_bias(enrolments: DataFrame, leads: DataFrame, as_of: date) -> DataFrame:
    """Measure how much matching on missing e-mails and phones biases each brand's dashboard lead time.

    An enrolment is ``invented`` if it matches only on missing keys, and ``backdated`` if such a match
    precedes its earliest valid match.
    """
    joined = lookup_join(
        enrolment_keys(enrolments, as_of).distinct(),
        _first_touches(leads, as_of),
        CONTACT_KEY,
    )
    lead_time = F.when(
        F.col("dt_lead") <= F.col("inscricao_ts"),
        seconds_between("dt_lead", "inscricao_ts"),
    )
    return (
        joined.groupBy(*ENROLMENT_COLUMNS)
        .agg(
            F.max(lead_time).alias("shown"),
            F.max(F.when(F.col("key_hash") != EMPTY_HASH, lead_time)).alias("real"),
        )
        .dropna(subset="shown")
        .groupBy("brand_name")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(F.isnull("real")).alias("invented"),
            F.count_if(F.col("shown") > F.col("real")).alias("backdated"),
            seconds_to_hours(F.avg("shown")).alias("avg_hours_shown"),
            seconds_to_hours(F.avg("real")).alias("avg_hours_real"),
        )
    )
