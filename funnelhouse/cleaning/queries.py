"""Queries that show raw and cleaned values side by side, for inspecting each cleaning rule on real input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions import contacts
from funnelhouse.functions.times import parse_timestamp, utc_date
from funnelhouse.inputs import Inputs


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's name, trimmed, capitalised and split into first and last name."""
    return (
        Inputs(spark, data_dir)
        .raw_leads()
        .select("nome")
        .withColumns(contacts.name_columns(F.col("nome")))
    )


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's e-mail address, normalised, validated and hashed.

    The hash is the join key between leads and enrolments, so invalid addresses are hashed too.
    """
    leads = Inputs(spark, data_dir).raw_leads()
    return leads.select("email").withColumns(contacts.email_columns(F.col("email")))


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's phone number as digits, in international format and hashed.

    Numbers are assumed to be Brazilian; those with an unexpected length get no international format.
    """
    leads = Inputs(spark, data_dir).raw_leads()
    return leads.select("celular").withColumns(contacts.phone_columns(F.col("celular")))


def parse_enrolment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment's parsed timestamp and UTC date; both are null if parsing fails."""
    return (
        Inputs(spark, data_dir)
        .raw_enrolments()
        .select(
            "businesskey",
            "datainscricao",
            parse_timestamp(F.col("datainscricao")).alias("inscricao_ts"),
        )
        .withColumn("inscricao_dt", utc_date("inscricao_ts"))
    )
