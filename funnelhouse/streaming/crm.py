"""Lead profiles and first contacts, updated as CRM rows arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.cleaning.crm import clean_enrolments, clean_leads
from funnelhouse.crm import first_contact
from funnelhouse.crm.first_contact import (
    CONTACT_KEY,
    ENROLMENT_COLUMNS,
    LEAD_TIME_HOURS_COLUMN,
)
from funnelhouse.functions.ordering import latest
from funnelhouse.functions.times import utc_date
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import cached
from funnelhouse.sources.tables import collect_partition_values
from funnelhouse.sources.upserts import UpsertTable
from funnelhouse.streaming.job import BATCH_TIME, UpsertJob, is_new, with_batch_time

PROFILES_SCHEMA = """
    lead_sk string, first_touch_ts timestamp_ltz, last_touch_ts timestamp_ltz, touches bigint,
    complete_name string, email_hash string, phone_hash string
"""

# Profile columns taken from the latest touch, in tie-breaking order.
PROFILE_DETAILS = ("complete_name", "email_hash", "phone_hash")

_ENROLMENT_SCHEMA = "business_key string, brand_name string, inscricao_ts timestamp_ltz"
_KEY_SCHEMA = "key_kind string, key_hash string"


class LeadProfiles(UpsertJob):
    """Maintains one row per lead. Touches are deduplicated by key in Spark's state store, so each counts once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        latest_touch = latest("last_touch_ts", *PROFILE_DETAILS)
        merge_aggs = {
            name: latest_touch[name] for name in ("last_touch_ts", *PROFILE_DETAILS)
        }
        merge_aggs |= {
            "first_touch_ts": F.min("first_touch_ts"),
            "touches": F.sum("touches"),
        }
        self.table = UpsertTable(
            spark, f"{self.root}/profiles", PROFILES_SCHEMA, ["lead_sk"], merge_aggs
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        grouped_touches = with_batch_time(clean_leads(raw_df)).groupBy(
            "lead_sk", "dt_lead"
        )
        # A duplicate touch does not increase the count, but its spelling of the name may still win the tie-break.
        return grouped_touches.agg(
            latest("dt_lead", *PROFILE_DETAILS).alias("touch"), is_new().alias("is_new")
        ).select(
            "lead_sk",
            F.col("dt_lead").alias("first_touch_ts"),
            F.col("dt_lead").alias("last_touch_ts"),
            F.col("is_new").cast("bigint").alias("touches"),
            *[f"touch.{name}" for name in PROFILE_DETAILS],
        )


def union_crm_streams(
    raw_enrolments_df: DataFrame, raw_leads_df: DataFrame
) -> DataFrame:
    """Union the two CRM streams as input for `FirstContacts`. Each row has only its own source's timestamp set."""
    return raw_enrolments_df.unionByName(raw_leads_df, allowMissingColumns=True)


class FirstContacts(UpsertJob):
    """Matches each recent enrolment to its first contact, regardless of which arrives first.

    A stream-stream join would pair all enrolments and touches that share a key, such as a missing e-mail.
    Instead, Spark's state store tracks the earliest touch and the enrolment days per key, and each batch joins its
    enrolments to that state. Stored enrolments are read only when a batch contains an earlier touch for their key,
    and then only from that key's day partitions.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: date):
        super().__init__(spark, root)
        self.as_of = as_of
        self.keys = UpsertTable(
            spark,
            f"{self.root}/enrolment_keys",
            f"{_ENROLMENT_SCHEMA}, {_KEY_SCHEMA}, day date",
            [*ENROLMENT_COLUMNS, *CONTACT_KEY, "day"],
            partition_column="day",
        )
        self.table = UpsertTable(
            spark,
            f"{self.root}/matches",
            f"{_ENROLMENT_SCHEMA}, first_contact_ts timestamp_ltz, {LEAD_TIME_HOURS_COLUMN} double",
            ENROLMENT_COLUMNS,
            {
                "first_contact_ts": F.min("first_contact_ts"),
                LEAD_TIME_HOURS_COLUMN: F.max(LEAD_TIME_HOURS_COLUMN),
            },
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Return the batch's enrolments plus a state row per key in the batch. State rows have no ``inscricao_ts``."""
        enrolment_keys_df = first_contact.enrolment_keys(
            clean_enrolments(raw_df), self.as_of
        )
        enrolment_keys_df = enrolment_keys_df.withColumn(
            "day", utc_date("inscricao_ts")
        )
        all_keys_df = enrolment_keys_df.unionByName(
            first_contact.touch_keys(clean_leads(raw_df), self.as_of),
            allowMissingColumns=True,
        )
        earliest_touch = F.min(
            F.when(F.isnotnull("dt_lead"), F.struct("dt_lead", BATCH_TIME))
        ).alias("earliest")
        # The lookback period bounds the number of days collected per key.
        key_state = with_batch_time(all_keys_df).groupBy(*CONTACT_KEY)
        key_state = key_state.agg(
            earliest_touch, F.collect_set("day").alias("days"), is_new().alias("is_new")
        )
        has_earlier_touch = (
            F.col(f"earliest.{BATCH_TIME}") == F.current_timestamp()
        ) & ~F.col("is_new")
        stale_days = F.when(
            has_earlier_touch,
            F.filter("days", lambda day: day >= utc_date("earliest.dt_lead")),
        )
        key_state = key_state.select(
            *CONTACT_KEY, "earliest.dt_lead", stale_days.alias("stale_days")
        )
        return enrolment_keys_df.unionByName(key_state, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            new_keys_df = (
                batch_df.dropna(subset="inscricao_ts").select(*self.keys.key).distinct()
            )
            touches_df = batch_df.dropna(subset="dt_lead").select(
                *CONTACT_KEY, "dt_lead"
            )
            stale_keys_df = batch_df.select(
                *CONTACT_KEY, F.explode("stale_days").alias("day")
            )
            stored_keys_df = self.keys.read(
                version - 1, collect_partition_values(stale_keys_df, "day")
            )
            keys_df = new_keys_df.unionByName(
                adaptive_join(
                    stored_keys_df, stale_keys_df, stale_keys_df.columns, "left_semi"
                )
            )
            self.table.upsert(
                version,
                first_contact.matched_with_lead_time(
                    first_contact.match_first_contacts(keys_df, touches_df)
                ),
            )
            self.keys.upsert(version, new_keys_df)
