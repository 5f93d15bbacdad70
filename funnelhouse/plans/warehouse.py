"""Warehouse storage layout and table definitions."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse import schemas
from funnelhouse.sources.storage import Folder
from funnelhouse.sources.tables import COMPRESSION_OPTIONS, PartitionedTable
from funnelhouse.sources.web_export import SHARD

INGESTION_TS = "_ingestion_ts"


def with_ingestion_ts(df: DataFrame) -> DataFrame:
    """Add an ingestion timestamp column."""
    return df.withColumn(INGESTION_TS, F.current_timestamp())


def drop_ingestion_ts(df: DataFrame) -> DataFrame:
    return df.drop(INGESTION_TS)


class Warehouse:
    """The warehouse layers under a single root directory.

    ``landing/`` and ``raw/`` hold the latest CRM snapshots, ``clean/`` five date-partitioned tables,
    ``quarantine/`` rows without a valid date, ``delivery/`` materialised dashboard views,
    ``derived/`` user-defined tables, and ``runs/`` the state of pipeline runs. Views are published
    to ``database`` in the catalog; its default name is derived from a hash of the root path.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = (
            database or f"funnelhouse_{sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.enrolments = self._clean("enrolments", schemas.ENROLMENTS, "inscricao_dt")
        self.leads = self._clean("leads", schemas.LEADS, "dt_lead_dt")
        self.events = self._clean("events", schemas.EVENTS, "event_date", "event_name")
        self.purchases = self._clean("purchases", schemas.EVENTS, "event_date")
        self.channel_funnel = self._clean(
            "channel_funnel", schemas.CHANNEL_FUNNEL, "event_dt"
        )
        self.rejected_enrolments_path = f"{self.root}/quarantine/enrolments"
        self.rejected_events = PartitionedTable(
            spark, f"{self.root}/quarantine/events", schemas.REJECTED_EVENTS, SHARD
        )
        self.runs_path = f"{self.root}/runs"

    def _clean(
        self, name: str, schema: str, date_column: str, *sort_columns: str
    ) -> PartitionedTable:
        path = f"{self.root}/clean/{name}"
        full_schema = f"{schema}, {INGESTION_TS} timestamp_ltz"
        return PartitionedTable(
            self.spark,
            path,
            full_schema,
            date_column,
            sort_columns,
            options=COMPRESSION_OPTIONS,
        )

    def exists(self) -> bool:
        return Folder(self.spark, self.root).exists("clean")

    def clean_tables(self) -> dict[str, PartitionedTable]:
        return {
            "enrolments": self.enrolments,
            "leads": self.leads,
            "events": self.events,
            "purchases": self.purchases,
            "channel_funnel": self.channel_funnel,
        }

    def landing_path(self, snapshot: str) -> str:
        return f"{self.root}/landing/{snapshot}"

    def raw_path(self, snapshot: str) -> str:
        return f"{self.root}/raw/{snapshot}"

    def delivery_path(self, view: str) -> str:
        return f"{self.root}/delivery/{view}"
