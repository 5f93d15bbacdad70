"""Predefined ingestion jobs over an input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelhouse import schemas
from funnelhouse.inputs import ENROLMENTS, LEADS, Inputs
from funnelhouse.session import in_parallel, scratch_folder
from funnelhouse.sources import snapshots
from funnelhouse.sources.tables import read_table


def crm_snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract yesterday's and then today's enrolments to the same landing path, and return the final snapshot.

    The CRM does not track updates or deletes, so each extract is a full snapshot that must replace the previous one.
    """
    inputs = Inputs(spark, data_dir)
    landing_path = scratch_folder(spark, "landing")
    for daily_inputs in (inputs.previous, inputs):
        connection = snapshots.ParquetConnection(
            {ENROLMENTS: daily_inputs.path(ENROLMENTS)}
        )
        snapshots.extract_snapshot(
            spark, connection, f"SELECT * FROM {ENROLMENTS}", landing_path
        )
    return read_table(spark, landing_path)


def crm_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite yesterday's raw tables with today's landed snapshots, and profile the loaded columns.

    The result has one row per table and column. A spike in nulls or a drop in distinct values is an early sign
    of a broken extract.
    """
    inputs = Inputs(spark, data_dir)
    raw_dir = scratch_folder(spark, "raw")

    def load_table(name: str, schema: str) -> DataFrame:
        snapshots.load_raw_table(
            spark, inputs.previous.path(name), f"{raw_dir}/{name}", schema
        )
        df = snapshots.load_raw_table(
            spark, inputs.path(name), f"{raw_dir}/{name}", schema
        )
        return snapshots.profile_columns(df, name)

    enrolments_profile, leads_profile = in_parallel(
        spark,
        partial(load_table, ENROLMENTS, schemas.RAW_ENROLMENTS),
        partial(load_table, LEADS, schemas.RAW_LEADS),
    )
    return enrolments_profile.unionByName(leads_profile)
