"""Contact identity resolution: cluster the e-mail addresses and phone numbers that co-occur in leads and enrolments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import valid_email
from funnelhouse.functions.text import null_if_empty
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.skew import fits_broadcast, lookup_join
from funnelhouse.operators.typos import one_edit_pairs
from funnelhouse.session import materialise

# A key linked to more distinct keys than this is treated as a placeholder that does not identify a person.
MAX_KEY_DEGREE = 20

CONTACT_KEY_COLUMNS = ("email_key", "phone_key")
EMAIL_PREFIX, PHONE_PREFIX = "e:", "p:"


def contact_rows(enrolments: DataFrame, leads: DataFrame) -> DataFrame:
    """Union leads and enrolments, deriving ``email_key`` and ``phone_key`` (null if missing or invalid)."""
    common_columns = [
        F.concat(F.lit(EMAIL_PREFIX), valid_email()).alias("email_key"),
        F.concat(F.lit(PHONE_PREFIX), "phone_e164").alias("phone_key"),
        null_if_empty(F.col("name_clean")).alias("name"),
    ]
    return leads.select(*common_columns, "dt_lead").unionByName(
        enrolments.select(*common_columns, "business_key", "inscricao_ts"),
        allowMissingColumns=True,
    )


def find_placeholder_keys(edges: DataFrame, max_degree: int) -> DataFrame:
    """Return each ``key`` whose degree (``count``) exceeds ``max_degree``. ``edges`` must be deduplicated."""
    degrees = (
        edges.select(F.explode(F.array(*CONTACT_KEY_COLUMNS)).alias("key"))
        .groupBy("key")
        .count()
    )
    return materialise(degrees.filter(F.col("count") > max_degree), "placeholders")


def nullify_placeholder_keys(contacts: DataFrame, max_degree: int) -> DataFrame:
    """Null out keys linked to more than ``max_degree`` others. ``contacts`` must be materialised and deduplicated."""
    placeholders = find_placeholder_keys(
        contacts.select(*CONTACT_KEY_COLUMNS).dropna().distinct(), max_degree
    )
    can_broadcast = fits_broadcast(placeholders)
    for key in CONTACT_KEY_COLUMNS:
        flagged = lookup_join(
            contacts,
            placeholders.toDF(key, "partners"),
            [key],
            "left",
            broadcast=can_broadcast,
        )
        contacts = flagged.withColumn(
            key, F.when(F.isnull("partners"), F.col(key))
        ).drop("partners")
    return contacts if can_broadcast else materialise(contacts, "sound-contacts")


def _find_key_components(clean_contacts: DataFrame) -> DataFrame:
    return connected_components(
        clean_contacts.select(*CONTACT_KEY_COLUMNS).dropna().distinct().toDF("a", "b")
    )


def cluster_contact_keys(
    contacts: DataFrame, max_degree: int = MAX_KEY_DEGREE
) -> DataFrame:
    """Assign each non-placeholder ``contact_key`` from `contact_rows` to its cluster (connected component)."""
    clean_contacts = nullify_placeholder_keys(
        materialise(contacts.select(*CONTACT_KEY_COLUMNS).distinct(), "contact-pairs"),
        max_degree,
    )
    members = _find_key_components(clean_contacts)
    cluster_stats = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        clean_contacts.select(F.explode(F.array(*CONTACT_KEY_COLUMNS)).alias("node"))
        .dropna()
        .distinct()
        .join(lookup_join(members, cluster_stats, ["component"]), "node", "left")
        .select(
            F.col("node").alias("contact_key"),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def build_golden_records(
    contacts: DataFrame, max_degree: int = MAX_KEY_DEGREE
) -> DataFrame:
    """Build one golden record per cluster: most frequent name, latest e-mail and phone, and activity metrics."""
    variants = contacts.groupBy(*CONTACT_KEY_COLUMNS, "name", "business_key").agg(
        F.count("*").alias("rows"),
        F.count("dt_lead").alias("touches"),
        F.min("dt_lead").alias("first_touch_ts"),
        F.min("inscricao_ts").alias("first_enrolment_ts"),
        F.min(-F.unix_micros(F.coalesce("dt_lead", "inscricao_ts"))).alias("age"),
    )
    clean_contacts = nullify_placeholder_keys(
        materialise(variants, "contact-variants"), max_degree
    )
    keyed = clean_contacts.withColumn("node", F.coalesce(*CONTACT_KEY_COLUMNS)).dropna(
        subset="node"
    )
    clustered = lookup_join(
        keyed, _find_key_components(clean_contacts), ["node"], "left"
    )
    clustered = materialise(
        clustered.select(
            *clean_contacts.columns, F.coalesce("component", "node").alias("person")
        ),
        "people",
    )

    def get_latest_value(column: str, prefix: str) -> Column:
        key = F.min(F.when(F.isnotnull(column), F.struct("age", column)))[column]
        return F.substr(key, F.lit(len(prefix) + 1))

    best_names = (
        clustered.dropna(subset="name")
        .groupBy("person", "name")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("person")
        .agg(F.min(F.struct(-F.col("rows"), "name"))["name"].alias("best_name"))
    )
    aggregations = {
        "best_email": get_latest_value("email_key", EMAIL_PREFIX),
        "best_phone": get_latest_value("phone_key", PHONE_PREFIX),
        "touches": F.sum("touches"),
        "enrolments": F.count_distinct("business_key"),
        "first_touch_ts": F.min("first_touch_ts"),
        "first_enrolment_ts": F.min("first_enrolment_ts"),
    }
    profiles = clustered.groupBy("person").agg(
        F.min(F.least(*CONTACT_KEY_COLUMNS)).alias("cluster_id"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return profiles.join(best_names, "person", "left").select(
        "cluster_id", "best_name", *aggregations
    )


def find_email_typos(enrolments: DataFrame, leads: DataFrame) -> DataFrame:
    """Pair each enrolment e-mail that has no exact lead match with the lead e-mails at edit distance 1."""

    def count_by_email(df: DataFrame, prefix: str) -> DataFrame:
        with_email = df.filter(F.col("email_normalized") != "")
        return (
            with_email.groupBy("email_normalized")
            .count()
            .toDF(f"{prefix}_email", f"{prefix}_rows")
        )

    lead_emails = count_by_email(leads, "lead")
    unmatched = count_by_email(enrolments, "enrolment").join(
        lead_emails, F.col("enrolment_email") == F.col("lead_email"), "left"
    )
    unmatched = unmatched.filter(F.isnull("lead_rows")).select(
        "enrolment_email", "enrolment_rows"
    )
    return one_edit_pairs(
        unmatched, "enrolment_email", lead_emails, "lead_email"
    ).select("enrolment_email", "lead_email", "enrolment_rows", "lead_rows")
