"""Probabilistic record linkage between enrolments and leads that share no exact key.

Every enrolment is scored against every lead without a cross join, because a pair's weight depends only on its
agreement pattern. Leads are pre-aggregated into a cube that keys each field by its full value, its core or a
wildcard. Each enrolment then looks up the lead and person counts for each agreement pattern. This replaces
blocking: no candidates are missed, and a common name costs no more than a rare one.

Most e-mail addresses and phone numbers belong to only a few leads and would inflate the cube with unused cells.
These rare values are excluded from the cube; their leads are joined to the matching enrolments and then counted.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.models.agreement import (
    CLOSE,
    DIFFERENT,
    AGREEMENT_LEVELS,
    MISSING,
    SAME,
    MatchWeights,
)
from funnelhouse.models.records import (
    CONTACT_FIELDS,
    ENROLMENT_COLUMNS,
    FIELDS,
    HASHES,
    PLACEHOLDER_NAME_THRESHOLD,
    applicant,
    prepare_linkage_records,
    with_core_fields,
)
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.operators.typos import one_edit_pairs
from funnelhouse.session import materialise

# An e-mail, a phone number or the core of either is rare if at most this many leads have it. Does not affect results.
RARE_LEADS = 50

_CORE_COLUMNS = [f"{field}_core" for field in FIELDS]
_CONTACT_VALUE_COLUMNS = [
    f"{field}{part}" for field in CONTACT_FIELDS for part in ("", "_core")
]
_LEVEL_COLUMNS = [f"{field}_level" for field in FIELDS]

# These also count as close at edit distance 1. Phone numbers are excluded, as unrelated ones often differ by a digit.
_TEXT_CORE_COLUMNS = ("name_core", "email_core")

# A field's match key is either the full or core prefix followed by the value, or the wildcard.
_FULL, _CORE, _ANYTHING = "=", "~", "*"


def link_records(
    enrolments: DataFrame,
    leads: DataFrame,
    min_probability: float = 0.5,
    placeholder_threshold: int = PLACEHOLDER_NAME_THRESHOLD,
) -> DataFrame:
    """Return the most likely lead for each enrolment with no exact e-mail or phone hash match, ignoring placeholders.

    Each link reports the agreement level of the three fields: ``same`` for full values, ``close`` for cores.
    ``match_weight`` decreases with the number of people sharing a matched value, and ``match_probability`` also with
    each competing candidate. Among the ``tied_leads`` that match equally well, the smallest ``lead_sk`` is returned.
    """
    records = prepare_linkage_records(enrolments, leads, placeholder_threshold)
    lead_records = records.dropna(subset="lead_sk")
    enrolled = materialise(
        enrolments.select(applicant(), *ENROLMENT_COLUMNS), "enrolled"
    )
    applicants = _with_exact_key_flag(
        records.filter(F.isnull("lead_sk")), enrolled, leads
    )
    frequencies = _value_frequencies(records)
    entries = materialise(
        _build_match_entries(applicants, _options(frequencies)), "described-applicants"
    )
    match_counts = materialise(
        count_matching_leads(entries, _with_common_flags(lead_records, frequencies)),
        "link-answers",
    )
    weights = MatchWeights.fit(count_pairs(match_counts))
    weight = _match_weight(weights, lead_records.select("person").distinct().count())
    links = _select_best_links(
        match_counts.dropna(subset="applicant").withColumn("match_weight", weight),
        weights.prior,
    )
    accepted_links = links.filter(F.col("match_probability") > min_probability)
    return enrolled.join(accepted_links, "applicant").distinct().drop("applicant")


def _with_exact_key_flag(
    applicants: DataFrame, enrolled: DataFrame, leads: DataFrame
) -> DataFrame:
    """Add ``has_exact_key``: whether any lead has the hash of the applicant's usable e-mail or phone number."""

    def unpivot_hashes(rows: DataFrame, *id_cols: str) -> DataFrame:
        hashes = rows.unpivot(list(id_cols), list(HASHES), "field", "hash").filter(
            F.col("hash") != ""
        )
        return hashes.withColumn("hash", F.unhex(F.md5("hash")))

    matched = adaptive_join(
        unpivot_hashes(enrolled, "applicant"),
        unpivot_hashes(leads).distinct(),
        ["field", "hash"],
        "left_semi",
    )
    matched = matched.groupBy("applicant").agg(
        *(F.bool_or(F.col("field") == name).alias(name) for name in HASHES)
    )
    email_match, phone_match = (
        (F.col(key) != "") & F.col(f"{key}_hash").eqNullSafe(True)
        for key in CONTACT_FIELDS
    )
    joined = adaptive_join(applicants, matched, ["applicant"], "left")
    return joined.select(
        *applicants.columns, (email_match | phone_match).alias("has_exact_key")
    )


def _value_frequencies(records: DataFrame) -> DataFrame:
    """Return the ``people`` count and the ``is_sought`` and ``is_rare`` flags per relevant ``field`` and ``value``."""
    is_contact = F.col("field").isin(_CONTACT_VALUE_COLUMNS)
    frequencies = (
        with_core_fields(records)
        .unpivot("person", [*FIELDS, *_CORE_COLUMNS], "field", "value")
        .filter(F.col("value") != "")
        .groupBy("field", "value")
        .agg(
            F.count_distinct("person").alias("people"),
            F.bool_or(F.isnull("person")).alias("is_sought"),
            (is_contact & (F.count("person") <= RARE_LEADS)).alias("is_rare"),
        )
    )
    is_relevant = (
        F.col("is_sought")
        | F.col("field").isin(*_TEXT_CORE_COLUMNS)
        | (is_contact & ~F.col("is_rare"))
    )
    return materialise(frequencies.filter(is_relevant), "link-values")


def _with_common_flags(leads: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add ``<value>_is_common`` for e-mail, phone and their cores: true, or null if the value is rare or empty."""
    common = materialise(
        frequencies.filter(
            F.col("field").isin(_CONTACT_VALUE_COLUMNS) & ~F.col("is_rare")
        ),
        "common-contacts",
    )
    leads = with_core_fields(leads)
    for name in _CONTACT_VALUE_COLUMNS:
        flags = (
            common.filter(F.col("field") == name)
            .select("value", F.lit(True))
            .toDF(name, f"{name}_is_common")
        )
        leads = adaptive_join(leads, flags, [name], "left")
    return leads


def _match_value(name: str) -> Column:
    """Return the prefixed match key for a full value or core column, or null if it is empty."""
    return F.when(
        F.col(name) != "",
        F.concat(F.lit(_CORE if name in _CORE_COLUMNS else _FULL), name),
    )


def _match_option(
    level: Column | int,
    match_key: Column,
    n_people: Column | int = 0,
    is_rare: Column | bool = False,
) -> Column:
    """Build a match option struct: the agreement level, match key (``sought``), ``people`` count and rarity flag."""
    stats = F.lit(n_people).cast("bigint").alias("people"), F.lit(is_rare).alias(
        "is_rare"
    )
    return F.struct(F.lit(level).alias("level"), match_key.alias("sought"), *stats)


def _options(frequencies: DataFrame) -> DataFrame:
    """Collect the ``options`` that match at least one lead for each applicant ``field`` and ``value``."""
    text_cores = frequencies.filter(F.col("field").isin(*_TEXT_CORE_COLUMNS))
    lead_values = text_cores.filter("people > 0").selectExpr(
        "field AS lead_field", "value AS found", "people", "is_rare"
    )
    fuzzy_matches = one_edit_pairs(
        text_cores.filter("is_sought").select("field", "value"),
        "value",
        lead_values,
        "found",
    )
    shared = frequencies.filter("is_sought AND people > 0")
    exact_matches = shared.selectExpr(
        "field", "value", "value AS found", "people", "is_rare"
    )

    is_core = F.col("field").isin(_CORE_COLUMNS)
    match_key = F.concat(F.when(is_core, _CORE).otherwise(_FULL), "found")
    option = _match_option(
        F.when(is_core, CLOSE).otherwise(SAME),
        match_key,
        F.col("people"),
        F.col("is_rare"),
    )
    matches = exact_matches.unionByName(
        fuzzy_matches.filter("field = lead_field").select(exact_matches.columns)
    )
    # The list is bounded: a string has at most 2 * length * alphabet size neighbours at edit distance 1.
    return matches.groupBy("field", "value").agg(
        F.collect_list(option).alias("options")
    )


def _build_match_entries(applicants: DataFrame, options: DataFrame) -> DataFrame:
    """Build one ``entry`` per applicant and name variant, with all match options for each field.

    Applicants with an exact key are used only for training, so their ``applicant`` id is set to null.
    """

    def pivot_value(field: str, value: Column) -> Column:
        return F.first(F.when(F.col("field") == field, value), ignorenulls=True)

    def build_options(field: str) -> Column:
        value_options = [
            F.coalesce(pivot_value(name, F.col("options")), F.array())
            for name in (field, f"{field}_core")
        ]
        missing_key = F.when(pivot_value(field, F.col("value") != ""), _FULL).otherwise(
            _ANYTHING
        )
        return F.concat(
            F.array(
                _match_option(DIFFERENT, F.lit(_ANYTHING)),
                _match_option(MISSING, missing_key),
            ),
            *value_options,
        )

    name_variants = applicants.dropDuplicates(["applicant", "name"])
    unmatched_id = F.when(~F.col("has_exact_key"), F.col("applicant")).alias(
        "applicant"
    )
    entry_id = F.monotonically_increasing_id().alias("entry")
    entries = materialise(
        name_variants.select(entry_id, unmatched_id, *FIELDS), "link-entries"
    )
    unpivoted = with_core_fields(entries).unpivot(
        ["entry", "applicant"], [*FIELDS, *_CORE_COLUMNS], "field", "value"
    )
    return (
        adaptive_join(unpivoted, options, ["field", "value"], "left")
        .groupBy("entry", "applicant")
        .agg(*(build_options(field).alias(f"{field}_options") for field in FIELDS))
    )


def _explode_options(rows: DataFrame, field: str) -> DataFrame:
    option_cols = [
        f"{field}_{suffix}" for suffix in ("level", "sought", "people", "is_rare")
    ]
    return rows.select("*", F.inline(f"{field}_options").alias(*option_cols)).drop(
        f"{field}_options"
    )


def count_matching_leads(applicants: DataFrame, lead_records: DataFrame) -> DataFrame:
    """Count matching ``leads`` and ``people`` per applicant and ``<field>_level`` combination, with the first lead.

    The levels are nested: "different" is a wildcard that includes all leads, and "close" includes "same".
    Rows without an ``applicant`` id have only the levels and the lead count populated.
    """
    detail_cols = [
        "applicant",
        *(f"{field}_people" for field in FIELDS),
        "people",
        "first",
    ]
    columns = [
        *_LEVEL_COLUMNS,
        "leads",
        *(F.when(F.isnotnull("applicant"), F.col(x)).alias(x) for x in detail_cols),
    ]
    return (
        _match_common_values(applicants, lead_records)
        .select(columns)
        .union(_match_rare_values(applicants, lead_records).select(columns))
    )


def _aggregate_leads(leads: DataFrame, *keys: str) -> DataFrame:
    return (
        leads.groupBy(*keys, "person")
        .agg(F.count("*").alias("leads"), F.min("lead_sk").alias("lead_sk"))
        .groupBy(*keys)
        .agg(
            F.sum("leads").alias("leads"),
            F.count("*").alias("people"),
            F.min(F.struct("lead_sk", "person")).alias("first"),
        )
    )


def _match_common_values(applicants: DataFrame, leads: DataFrame) -> DataFrame:
    """Count matches that use no rare e-mail or phone. A wildcard matches all leads and, separately, the blank ones."""
    for field in FIELDS:
        applicants = applicants.withColumn(
            f"{field}_is_given", F.col(f"{field}_options")[1]["sought"] == _FULL
        )
        applicants = _explode_options(applicants, field).filter(
            f"NOT {field}_is_rare AND {field}_level != {MISSING}"
        )
        values = [
            (
                F.when(F.col(f"{name}_is_common"), _match_value(name))
                if field in CONTACT_FIELDS
                else _match_value(name)
            )
            for name in (field, f"{field}_core")
        ]
        match_keys = F.explode(
            F.array(*values, F.when(F.col(field) == "", _FULL), F.lit(_ANYTHING))
        )
        is_blank = F.col("description") == _FULL
        join_key = F.when(is_blank, _ANYTHING).otherwise(F.col("description"))
        leads = leads.withColumn("description", match_keys).dropna(subset="description")
        leads = leads.withColumns(
            {f"{field}_sought": join_key, f"{field}_is_blank": is_blank}
        )

    key_cols, blank_cols = (
        [f"{field}_{suffix}" for field in FIELDS] for suffix in ("sought", "is_blank")
    )
    # Leads that agree on no field are never linked, so their ids can be set to null.
    has_agreement = F.greatest(*(F.col(key) != _ANYTHING for key in key_cols))
    leads = leads.withColumns(
        {name: F.when(has_agreement, F.col(name)) for name in ("lead_sk", "person")}
    )
    match_counts = adaptive_join(
        applicants,
        _aggregate_leads(leads, *key_cols, *blank_cols).hint("merge"),
        key_cols,
    )
    for field in FIELDS:
        level = F.col(f"{field}_level")
        has_value = F.col(f"{field}_is_given")
        levels = (
            F.when(F.col(f"{field}_is_blank"), F.when(has_value, F.lit([MISSING])))
            .when(has_value, F.array(level))
            .otherwise(F.lit([DIFFERENT, MISSING]))
        )
        match_counts = match_counts.withColumn(f"{field}_level", F.explode(levels))
    return match_counts


def _match_rare_values(applicants: DataFrame, leads: DataFrame) -> DataFrame:
    """Count matches that use a rare e-mail or phone. Each is counted once, under its first rare field (``anchor``)."""

    def broadest_rare_key(field: str) -> Column:
        rare_keys = (
            F.when(F.isnull(f"{name}_is_common"), _match_value(name))
            for name in (f"{field}_core", field)
        )
        return F.struct(
            F.lit(field).alias("anchor"), F.coalesce(*rare_keys).alias("sought")
        )

    def select_applicant_keys(field: str) -> DataFrame:
        rare_options = _explode_options(applicants, field).filter(f"{field}_is_rare")
        return rare_options.select(
            "entry",
            F.lit(field).alias("anchor"),
            F.col(f"{field}_sought").alias("sought"),
        )

    keyed_leads = leads.select(
        "lead_sk",
        "person",
        *FIELDS,
        F.inline(F.array(*map(broadest_rare_key, CONTACT_FIELDS))),
    )
    pairs = reduce(DataFrame.union, map(select_applicant_keys, CONTACT_FIELDS)).join(
        keyed_leads.hint("merge"), ["anchor", "sought"]
    )
    pairs = with_core_fields(pairs.join(applicants.hint("merge"), "entry"))
    for field in FIELDS:
        match_keys = (
            F.concat(F.lit(_FULL), field),
            _match_value(f"{field}_core"),
            F.lit(_ANYTHING),
        )
        pairs = _explode_options(pairs, field).filter(
            F.col(f"{field}_sought").isin(*match_keys)
        )
    first_rare_field = F.coalesce(
        *(F.when(F.col(f"{field}_is_rare"), field) for field in CONTACT_FIELDS)
    )
    option_cols = [
        f"{field}_{suffix}"
        for field in FIELDS
        for suffix in ("level", "sought", "people")
    ]
    return _aggregate_leads(
        pairs.filter(F.col("anchor") == first_rare_field),
        "entry",
        "applicant",
        *option_cols,
    )


def count_pairs(match_counts: DataFrame) -> np.ndarray:
    """Return the exact number of applicant-lead pairs for each of the 64 combinations of agreement levels."""
    pair_counts = np.zeros([len(AGREEMENT_LEVELS)] * len(FIELDS))
    for *levels, count in (
        match_counts.groupBy(*_LEVEL_COLUMNS)
        .agg(F.sum(F.col("leads").cast("double")))
        .collect()
    ):
        pair_counts[tuple(levels)] = count
    for axis in range(pair_counts.ndim):
        by_level = np.moveaxis(pair_counts, axis, 0)
        by_level[DIFFERENT] -= by_level[MISSING] + by_level[CLOSE]
        by_level[CLOSE] -= by_level[SAME]
    return pair_counts.clip(min=0)


def _match_weight(weights: MatchWeights, n_people: int) -> Column:
    """Sum the frequency-adjusted field weights. Each extra person with a value adds 1/n_people to its u-probability."""

    def field_weight(
        field: str, level_weights: list[float], u_probs: list[float]
    ) -> Column:
        level = F.col(f"{field}_level")
        n_others = F.greatest(F.col(f"{field}_people") - 1, F.lit(0))
        frequency_penalty = F.log2(
            1 + n_others / (max(n_people, 1) * F.get(F.lit(u_probs), level))
        )
        # Floor the weight so that agreement on even a very common value outranks disagreement.
        return F.greatest(
            F.get(F.lit(level_weights), level) - frequency_penalty,
            level_weights[DIFFERENT] + level * 1e-6,
        )

    return sum(map(field_weight, FIELDS, weights.by_field, weights.by_chance))


def _select_best_links(match_counts: DataFrame, prior: float) -> DataFrame:
    """Select the highest-weight link per applicant and compute its match probability.

    Wildcard fields in a lead's highest-weight row are true disagreements; otherwise another row would score higher.
    """
    link_cols = [
        (-F.col("match_weight")).alias("rank"),
        (-sum(map(F.col, _LEVEL_COLUMNS))).alias("vagueness"),
        F.lower(F.hex("first.lead_sk")).alias("lead_sk"),
        *[
            F.get(F.lit(list(AGREEMENT_LEVELS)), f"{field}_level").alias(
                f"{field}_agreement"
            )
            for field in FIELDS
        ],
        "match_weight",
        F.col("leads").alias("tied_leads"),
        F.col("people").alias("tied_people"),
    ]
    odds = F.pow(F.lit(2.0), F.col("best.match_weight") + prior)
    return (
        match_counts.filter(F.greatest(*_LEVEL_COLUMNS) >= CLOSE)
        .repartition("applicant")
        .groupBy("applicant", "first.person")
        .agg(F.min(F.struct(*link_cols)).alias("best"))
        .groupBy("applicant")
        .agg(
            F.min("best").alias("best"),
            F.sum(odds * F.col("best.tied_people")).alias("all_odds"),
        )
        .select(
            "applicant",
            "best.*",
            (odds / (1 + F.col("all_odds"))).alias("match_probability"),
        )
        .drop("rank", "vagueness")
    )
