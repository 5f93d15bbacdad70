"""Clean CRM enrolments and lead touches. Duplicate rows are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse import schemas
from funnelhouse.functions import contacts
from funnelhouse.functions.text import empty_if_null, sha256_hex
from funnelhouse.functions.times import parse_timestamp, utc_date
from funnelhouse.operators.parsing import where_parsed

# A lead's surrogate key is the hash of these cleaned columns, concatenated with the separator.
LEAD_KEY_PARTS = ("name_clean", "email_normalized", "phone_digits")
LEAD_KEY_SEPARATOR = "|"


def _with_clean_contact(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        contacts.name_columns(F.col("nome"))
        | contacts.email_columns(F.col("email"))
        | contacts.phone_columns(F.col("celular"))
    )


def clean_enrolments(raw: DataFrame) -> DataFrame:
    """Return enrolments that have a parseable timestamp, with standardised and hashed contact details."""
    parsed = where_parsed(raw, "inscricao_ts", parse_timestamp(F.col("datainscricao")))
    derived_columns = {
        "business_key": F.col("businesskey").cast("string"),
        "cpf_hash": sha256_hex(F.col("cpf")),
        "brand_name": contacts.clean_brand(F.col("dsmarca")),
        "inscricao_dt": utc_date("inscricao_ts"),
    }
    return (
        _with_clean_contact(parsed)
        .withColumns(derived_columns)
        .select(StructType.fromDDL(schemas.ENROLMENTS).names)
    )


def rejected_enrolments(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_enrolments` drops, each with a rejection ``reason``."""
    raw_timestamp = F.col("datainscricao")
    reason = F.when(raw_timestamp.isNull(), "missing_time").otherwise("unreadable_time")
    return raw.filter(parse_timestamp(raw_timestamp).isNull()).withColumn(
        "reason", reason
    )


def clean_leads(raw: DataFrame) -> DataFrame:
    """Return cleaned touches that have a timestamp. ``lead_sk`` identifies the lead, so it is not unique per row."""
    natural_key = F.concat_ws(
        LEAD_KEY_SEPARATOR, *[empty_if_null(F.col(part)) for part in LEAD_KEY_PARTS]
    )
    return (
        _with_clean_contact(raw.filter(F.col("dt_lead").isNotNull()))
        .withColumns(
            {"lead_sk": sha256_hex(natural_key), "dt_lead_dt": utc_date("dt_lead")}
        )
        .select(StructType.fromDDL(schemas.LEADS).names)
    )
