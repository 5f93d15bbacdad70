"""Clean and normalise enrolments and leads for comparison in `linkage`."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import email_domain
from funnelhouse.functions.text import empty_if_null, fingerprint
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise

HASHES = ("email_hash", "phone_hash")
ENROLMENT_COLUMNS = ("business_key", "inscricao_ts", *HASHES)
CONTACT_FIELDS = ("email", "phone")
FIELDS = ("name", *CONTACT_FIELDS)

# A full email or phone number shared by more names than this is a placeholder and is treated as missing.
PLACEHOLDER_NAME_THRESHOLD = 20

# Trailing digits that are the same with or without the country code, area code and mobile prefix.
SUBSCRIBER_DIGITS = 8

ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"

_MAX_DOMAIN_LENGTH = 253


def applicant() -> Column:
    """Return the enrolment ID. Exact duplicates share the same ID."""
    return fingerprint(*ENROLMENT_COLUMNS).alias("applicant")


def prepare_linkage_records(
    enrolments: DataFrame, leads: DataFrame, placeholder_threshold: int
) -> DataFrame:
    """Return deduplicated enrolments (keyed by `applicant`) and leads (by binary ``lead_sk``, with a ``person`` ID).

    Records hold the full `FIELDS`, empty where unusable. Other columns are dropped, as rows are shuffled repeatedly.
    """
    name = F.trim(
        F.regexp_replace(
            _normalise_text("name_clean", r"[^\p{L}\p{M}\s\p{Z}]"), r"[\s\p{Z}]+", " "
        )
    )
    text_fields = name.alias("name"), _normalise_text("email_normalized", r"\s").alias(
        "email"
    )
    fields = *text_fields, F.coalesce("phone_e164", "phone_digits").alias("phone")
    domain = F.when(F.col("email_is_valid"), email_domain()).alias("domain")
    lead_records = leads.select(F.unhex("lead_sk").alias("lead_sk"), *fields, domain)
    records = enrolments.select(applicant(), *fields).unionByName(
        lead_records, allowMissingColumns=True
    )
    records = materialise(records.distinct(), "typed-records")
    records = materialise(
        _remove_placeholders(_repair_emails(records), placeholder_threshold),
        "sound-records",
    )
    return materialise(_with_person_ids(records), "records")


def with_core_fields(records: DataFrame) -> DataFrame:
    """Add ``<field>_core`` keys that tolerate variations: first and last name, email local part, subscriber number."""
    core_fields = {
        "name_core": F.regexp_replace("name", "(?<= ).* ", ""),
        "email_core": F.regexp_replace(
            F.substring_index("email", "@", 1), r"[^\p{L}\p{N}]", ""
        ),
        "phone_core": F.right("phone", F.lit(SUBSCRIBER_DIGITS)),
    }
    return records.withColumns(core_fields)


def _normalise_text(column: str, strip_pattern: str) -> Column:
    """Lowercase the text and remove Latin accents and matches of ``strip_pattern``. Other scripts are preserved."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_LETTERS
    )
    unaccented = F.translate(
        F.lower(empty_if_null(F.col(column))), ACCENTED_LETTERS, base_letters
    )
    return F.regexp_replace(
        unaccented, rf"\p{{InCombiningDiacriticalMarks}}|{strip_pattern}", ""
    )


def _repair_emails(records: DataFrame) -> DataFrame:
    """Insert a missing @ before the email suffix that occurs most often among the leads' domains."""
    domains = records.dropna(subset="domain").groupBy("domain").count()
    malformed = (
        records.filter(~F.col("email").contains("@") & (F.length("email") > 1))
        .select("email")
        .distinct()
    )
    lengths = F.sequence(
        F.lit(1), F.least(F.length("email") - 1, F.lit(_MAX_DOMAIN_LENGTH))
    )
    suffixes = malformed.withColumn("length", F.explode(lengths)).withColumn(
        "domain", F.right("email", "length")
    )
    repaired = F.concat(
        F.left("email", F.length("email") - F.col("length")), F.lit("@"), "domain"
    )
    best_repair = F.max_by(repaired, F.struct("count", "length")).alias("repaired")
    repairs = (
        adaptive_join(suffixes, domains, ["domain"]).groupBy("email").agg(best_repair)
    )
    joined = adaptive_join(records, repairs, ["email"], "left")
    return joined.withColumn("email", F.coalesce("repaired", "email")).drop(
        "repaired", "domain"
    )


def _remove_placeholders(records: DataFrame, threshold: int) -> DataFrame:
    contacts = records.select(
        "name", F.explode(F.array(*CONTACT_FIELDS)).alias("value")
    ).distinct()
    placeholders = materialise(
        contacts.groupBy("value").count().filter(F.col("count") > threshold),
        "placeholders",
    )
    for field in CONTACT_FIELDS:
        flagged = adaptive_join(
            records, placeholders.toDF(field, "names"), [field], "left"
        )
        records = flagged.withColumn(
            field, F.when(F.isnull("names"), F.col(field)).otherwise("")
        ).drop("names")
    return records


def _with_person_ids(records: DataFrame) -> DataFrame:
    """Assign the same ``person`` ID to leads that are transitively linked by email or phone number."""
    email, phone = (
        F.when(F.isnotnull("lead_sk") & (F.col(field) != ""), F.col(field))
        for field in CONTACT_FIELDS
    )
    people = connected_components(
        records.select(email.alias("a"), phone.alias("b")).dropna().distinct()
    )
    joined = adaptive_join(
        records.withColumn("node", F.coalesce(email, phone, "lead_sk")),
        people,
        ["node"],
        "left",
    )
    return joined.select(
        *records.columns,
        F.unhex(F.md5(F.coalesce("component", "node"))).alias("person"),
    )
