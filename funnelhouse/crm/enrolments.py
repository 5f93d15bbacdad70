"""Reports on enrolments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import clean_brand, valid_email
from funnelhouse.functions.numbers import safe_divide
from funnelhouse.functions.ordering import earliest
from funnelhouse.functions.text import ascii_digits, matches, null_if_empty

ROLLUP_LEVELS = ("periodocaptacao", "brand_name", "dsmodalidade", "uf")

# A tax number (CPF) has 11 digits. Values that repeat a single digit are placeholders and are excluded.
TAX_NUMBER_PATTERN = r"(?!(.)\1{10})[0-9]{11}"


def first_applications(enrolments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the earliest record per business key: its timestamp, date and ``extra_columns``, which also break ties."""
    columns = ("inscricao_ts", "inscricao_dt", *extra_columns)
    return (
        enrolments.filter(F.col("business_key").isNotNull())
        .groupBy("business_key")
        .agg(earliest(*columns).alias("first"))
        .select("business_key", *[f"first.{name}" for name in columns])
    )


def rollup(enrolments: DataFrame) -> DataFrame:
    """Count rows, distinct enrolments and distinct applicants by intake, brand, study mode and state, with subtotals.

    ``depth`` is the number of dimensions that a row is grouped by.
    """
    normalised_dimensions = {
        name: null_if_empty(F.upper(F.trim(name)))
        for name in ROLLUP_LEVELS
        if name != "brand_name"
    }
    rows = enrolments.withColumns(normalised_dimensions).select(
        *ROLLUP_LEVELS,
        "business_key",
        valid_email().alias("applicant"),
        F.lit(1).alias("weight"),
    )
    # A rollup of empty input has no grand total, so add a zero-weight dummy row and drop the extra groups it creates.
    dummy_row = enrolments.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    return (
        rows.unionByName(dummy_row, allowMissingColumns=True)
        .rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("weight").alias("row_count"),
            F.count_distinct("business_key").alias("enrolments"),
            F.count_distinct("applicant").alias("applicants"),
        )
        .filter((F.col("row_count") > 0) | (F.col("depth") == 0))
        .select("depth", *ROLLUP_LEVELS, "row_count", "enrolments", "applicants")
    )


def enrolment_pacing(enrolments: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and cumulative enrolments per intake and brand, with the cumulative share."""
    partition_keys = ("periodocaptacao", "brand_name")
    partition_window = Window.partitionBy(*partition_keys)
    date_window = partition_window.orderBy(F.unix_date("inscricao_dt"))
    return (
        first_applications(enrolments, *partition_keys)
        .groupBy(*partition_keys, "inscricao_dt")
        .agg(F.count("*").alias("enrolments"))
        .withColumn(
            "last_7_days", F.sum("enrolments").over(date_window.rangeBetween(-6, 0))
        )
        .withColumn("cumulative", F.sum("enrolments").over(date_window))
        .withColumn(
            "share_of_total",
            safe_divide("cumulative", F.sum("enrolments").over(partition_window)),
        )
    )


def brand_overlap(raw_enrolments: DataFrame) -> DataFrame:
    """Return the number of shared applicants (by tax number) and the Jaccard overlap for each pair of brands.

    Applicants are pre-aggregated by their set of brands, so pairs are generated once per set rather than
    once per applicant. Self-pairs provide each brand's total.
    """

    def brand_total(side: str) -> Column:
        self_pair_count = F.when(
            F.col("brand_a") == F.col("brand_b"), F.col("shared_applicants")
        )
        return (
            F.max(self_pair_count)
            .over(Window.partitionBy(f"brand_{side}"))
            .alias(f"applicants_{side}")
        )

    union_size = (
        F.col("applicants_a") + F.col("applicants_b") - F.col("shared_applicants")
    )
    return (
        raw_enrolments.withColumn("applicant", ascii_digits(F.col("cpf")))
        .filter(matches(F.col("applicant"), TAX_NUMBER_PATTERN))
        .groupBy("applicant")
        .agg(F.sort_array(F.collect_set(clean_brand(F.col("dsmarca")))).alias("brands"))
        .groupBy("brands")
        .count()
        .select("*", F.posexplode("brands").alias("position", "brand_a"))
        .withColumn(
            "brand_b",
            F.explode(F.slice("brands", F.col("position") + 1, F.size("brands"))),
        )
        .groupBy("brand_a", "brand_b")
        .agg(F.sum("count").alias("shared_applicants"))
        .select(
            "brand_a",
            "brand_b",
            brand_total("a"),
            brand_total("b"),
            "shared_applicants",
        )
        .filter(F.col("brand_a") < F.col("brand_b"))
        .withColumn("overlap", safe_divide("shared_applicants", union_size))
    )
