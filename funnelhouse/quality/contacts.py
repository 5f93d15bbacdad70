"""Data quality audits for CRM contact details and form input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm.first_contact import CONTACT_KEY, explode_contact_keys
from funnelhouse.functions.contacts import EMPTY_HASH, brand_label
from funnelhouse.functions.text import empty_if_null, null_if_empty


def contact_quality(enrolments: DataFrame) -> DataFrame:
    """Report missing and invalid contact details and the share of reachable applicants per brand and month."""
    is_email_missing = empty_if_null(F.col("email_normalized")) == ""
    is_phone_missing = F.col("phone_digits") == ""
    has_valid_phone = F.col("phone_e164").isNotNull()
    return enrolments.groupBy(
        brand_label(), F.trunc("inscricao_dt", "month").alias("enrolment_month")
    ).agg(
        F.count("*").alias("enrolments"),
        F.count_if(empty_if_null(F.col("complete_name")) == "").alias("missing_name"),
        F.count_if(is_email_missing).alias("missing_email"),
        F.count_if(~is_email_missing & ~F.col("email_is_valid")).alias("invalid_email"),
        F.count_if(is_phone_missing).alias("missing_phone"),
        F.count_if(~is_phone_missing & ~has_valid_phone).alias("invalid_phone"),
        F.count_if(F.col("cpf_hash") == EMPTY_HASH).alias("missing_cpf"),
        (F.count_if(F.col("email_is_valid") | has_valid_phone) / F.count("*")).alias(
            "reachable_rate"
        ),
    )


def shared_keys(
    enrolments: DataFrame, leads: DataFrame, min_names: int = 5
) -> DataFrame:
    """Find email and phone hashes shared by at least ``min_names`` names, and count the join pairs each produces."""

    def extract_contact_keys(df: DataFrame, is_lead: bool) -> DataFrame:
        contacts = df.withColumns(
            {"name": null_if_empty(F.col("name_clean")), "is_lead": F.lit(is_lead)}
        )
        return contacts.select("name", "is_lead", explode_contact_keys())

    return (
        extract_contact_keys(leads, True)
        .unionByName(extract_contact_keys(enrolments, False))
        .groupBy(*CONTACT_KEY)
        .agg(
            (F.col("key_hash") == EMPTY_HASH).alias("is_empty"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_if("is_lead").alias("lead_rows"),
            F.count_if(~F.col("is_lead")).alias("enrolment_rows"),
        )
        .filter(F.col("distinct_names") >= min_names)
        .withColumn("candidate_pairs", F.try_multiply("lead_rows", "enrolment_rows"))
    )


def unparseable_time_patterns(rejected: DataFrame) -> DataFrame:
    """Count quarantined enrolments by reason and timestamp pattern, masking digits as ``9`` and ASCII letters as ``a``.

    A frequent pattern, such as ``99/99/9999 99:99``, suggests that a form uses an unsupported timestamp format.
    """
    pattern = F.regexp_replace(
        F.regexp_replace("datainscricao", "[0-9]", "9"), "[A-Za-z]", "a"
    )
    return rejected.groupBy("reason", pattern.alias("shape")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("businesskey").alias("enrolments"),
        F.min("datainscricao").alias("example"),
    )
