"""The enrolment register: one row per business key, upserted from full snapshots.

The daily load only covers the last four dates. The register detects updates and deletes on records of any age.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.ordering import latest
from funnelhouse.sources.tables import has_table, read_table, write_table

TRACKED_COLUMNS = ("inscricao_ts", "email_hash", "phone_hash", "brand_name")


def merge_snapshot(path: str, enrolments: DataFrame) -> DataFrame:
    """Merge a cleaned full snapshot into the register at ``path``, creating it if needed, and return the result.

    Each key takes the values of its latest application. ``last_change`` is ``initial`` on the first load, then
    becomes ``inserted``, ``updated`` or ``deleted``. Keys missing from the snapshot are soft-deleted, and count
    as inserted if they reappear. The merge is idempotent.
    """
    snapshot = (
        enrolments.dropna(subset="business_key")
        .groupBy("business_key")
        .agg(latest(*TRACKED_COLUMNS).alias("new"))
    )
    new_values = F.struct(*[F.col(f"new.{name}") for name in TRACKED_COLUMNS])
    if not has_table(enrolments.sparkSession, path):
        merged = snapshot.withColumns(
            {"kept": new_values, "last_change": F.lit("initial")}
        )
    else:
        old_values = F.struct(*TRACKED_COLUMNS)
        change_type = (
            F.when(F.isnull("new"), "deleted")
            .when(
                F.isnull("last_change") | (F.col("last_change") == "deleted"),
                "inserted",
            )
            .when(new_values != old_values, "updated")
            .otherwise(F.col("last_change"))
        )
        merged = read_table(enrolments.sparkSession, path).join(
            snapshot, "business_key", "full"
        )
        merged = merged.withColumns(
            {
                "kept": F.when(F.isnull("new"), old_values).otherwise(new_values),
                "last_change": change_type,
            }
        )
    return write_table(merged.select("business_key", "kept.*", "last_change"), path)
