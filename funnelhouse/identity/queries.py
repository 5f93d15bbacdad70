"""Predefined identity resolution queries over an input folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.identity import browsers, erasure, people
from funnelhouse.inputs import ENROLMENTS, EXPORT, LEADS, Inputs
from funnelhouse.periods import DEFAULT_RUN_DATE
from funnelhouse.plans.loads import backfill_all
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.session import in_parallel, scratch_folder
from funnelhouse.sources.tables import write_table


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster e-mail addresses and phone numbers by person.

    Returns one row per address or number. Placeholders are excluded because they would merge unrelated people.
    """
    inputs = Inputs(spark, data_dir)
    return people.cluster_contact_keys(
        people.contact_rows(inputs.enrolments(), inputs.leads())
    )


def golden_contact_records(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write and return the master contacts table, with one golden record per person.

    Each record has the person's most frequent name, latest e-mail address and phone number, and activity metrics.
    """
    inputs = Inputs(spark, data_dir)
    records = people.build_golden_records(
        people.contact_rows(inputs.enrolments(), inputs.leads())
    )
    return write_table(records, table_path or scratch_folder(spark, "master-contacts"))


def email_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched enrolment e-mails with lead e-mails at edit distance 1.

    Finds the leads that an exact join misses because of a typo. An address may have several matches.
    """
    inputs = Inputs(spark, data_dir)
    return people.find_email_typos(inputs.enrolments(), inputs.leads())


def visitor_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch browsers into cross-device identities.

    Returns one row per browser. Browsers share an identity if they are transitively linked by signed-in accounts.
    """
    return browsers.stitch_browsers(Inputs(spark, data_dir).events())


def contact_erasure(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Apply due erasure requests to a scratch warehouse; return erased and remaining row counts per table and date.

    The input folder is not modified. Use the ``erase`` command to apply the requests to a real warehouse.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    enrolments = inputs.raw_enrolments()
    leads = inputs.raw_leads()
    in_parallel(
        spark,
        lambda: backfill_all(warehouse, enrolments, leads, inputs.path(EXPORT)),
        lambda: write_table(enrolments, warehouse.raw_path(ENROLMENTS)),
        lambda: write_table(leads, warehouse.raw_path(LEADS)),
    )
    return erasure.erase(warehouse, inputs.erasure_requests(), run_date)
