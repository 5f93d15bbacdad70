"""Readers for the input folder used by the predefined queries."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from funnelhouse import schemas
from funnelhouse.cleaning.crm import clean_enrolments, clean_leads
from funnelhouse.cleaning.events import flatten_events
from funnelhouse.periods import Period
from funnelhouse.plans.warehouse import Warehouse, drop_ingestion_ts
from funnelhouse.sources.arrivals import read_validated_file_stream
from funnelhouse.sources.deliveries import read_validated
from funnelhouse.sources.web_export import read_export, stream_export

ENROLMENTS = "crm_enrolments"
LEADS = "crm_leads"
EXPORT = "ga_events"


@dataclass(frozen=True)
class Inputs:
    """A folder with ``crm_enrolments.parquet``, ``crm_leads.parquet`` and ``ga_events.parquet``.

    Each may be a file or a folder, and may have a ``_prev`` twin that holds the same source a day earlier.
    Some queries also read ``ad_spend.parquet`` or ``erasure_requests.parquet``. A table that lacks a declared
    field is refused.

    The folder may instead be the root of a `Warehouse`. Cleaned rows then come from its tables, which spares
    a report the cleaning and lets it skip dates.
    """

    spark: SparkSession
    folder: str
    suffix: str = ""

    @property
    def previous(self) -> Inputs:
        return replace(self, suffix="_prev")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}{self.suffix}.parquet"

    def raw_enrolments(self) -> DataFrame:
        return read_validated(self.spark, self.path(ENROLMENTS), schemas.RAW_ENROLMENTS)

    def raw_leads(self) -> DataFrame:
        return read_validated(self.spark, self.path(LEADS), schemas.RAW_LEADS)

    def ad_spend(self) -> DataFrame:
        return read_validated(self.spark, self.path("ad_spend"), schemas.AD_SPEND)

    def erasure_requests(self) -> DataFrame:
        return read_validated(
            self.spark, self.path("erasure_requests"), schemas.ERASURE_REQUESTS
        )

    def export(self, shard_period: Period | None = None) -> DataFrame:
        return read_export(self.spark, self.path(EXPORT), shard_period)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if not self.suffix and warehouse.exists() else None

    def enrolments(self) -> DataFrame:
        if self.warehouse:
            return drop_ingestion_ts(self.warehouse.enrolments.read())
        return clean_enrolments(self.raw_enrolments())

    def leads(self) -> DataFrame:
        if self.warehouse:
            return drop_ingestion_ts(self.warehouse.leads.read())
        return clean_leads(self.raw_leads())

    def events(self) -> DataFrame:
        if self.warehouse:
            return drop_ingestion_ts(self.warehouse.events.read())
        return flatten_events(self.export())

    def enrolments_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_validated_file_stream(
            self.spark, self.path(ENROLMENTS), schemas.RAW_ENROLMENTS, files_per_batch
        )

    def leads_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_validated_file_stream(
            self.spark, self.path(LEADS), schemas.RAW_LEADS, files_per_batch
        )

    def export_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_export(self.spark, self.path(EXPORT), files_per_batch)
