"""Scan a corpus for credentials, using a random forest to filter out false positives.

A high-recall regex finds candidates: long tokens and shorter assigned values. Most are hashes, identifiers, URLs
or placeholders. A random forest trained on labelled findings separates these from secrets using length, character
class transitions, dictionary coverage, the path and the surrounding words. Scanning, feature extraction and
scoring all use built-in expressions, and only candidates are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.forest import fit_forest, with_forest_score
from funnelhouse.llm.frames import (
    ROW_KEY,
    select_with_row_key,
    let,
    materialise_with_cleanup,
    text_of,
)
from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise_measured

# Maximum number of labelled findings used to train the random forest.
MAX_FINDINGS = 50_000

# Corpus words need a relative frequency of at least 1 / DICTIONARY_WORDS, so at most this many qualify.
DICTIONARY_WORDS = 100_000

CONTEXT_CHARS = 48

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_LONG_TOKEN_PATTERN = r"[\w+/-]{20,}+(?:\.[\w-]{16,}+){0,2}+={0,2}+"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:] ?["'`]?)(?!//)[^\s"'`,;<>(){}\[\]@&]{8,}+"""
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_LONG_TOKEN_PATTERN}|{_ASSIGNED_VALUE_PATTERN})"

# Words that are common in code and configuration, regardless of the corpus language.
_CODE_WORDS = """
    access account admin application auth build change class client config connection content data database default
    demo dummy error example factory file function handler here host index insert local manager message name number
    object password path placeholder private provider public replace request response sample secret server service
    session settings string system test token type update user value version your
""".split()

# Feature patterns matched against the text before a candidate, the text on both sides, and the document path.
_PREFIX_FEATURE_PATTERNS = {
    "after_credential_word": r"(auth|bearer|credential|key|pass|pwd|secret|token)[a-z_]{0,12}\W{0,8}(is\W+)?\z",
    "after_digest_word": r"(checksum|commit|digest|etag|hash|integrity|md5|sha\d*|uuid|version|[\W_]id)\W{0,8}\z",
    "is_assigned": r"[=:]\W{0,3}\z",
    "is_in_address": r"://\S*\z",
    "is_address_password": r"://[^\s/:]+:\z",
}
_CONTEXT_FEATURE_PATTERNS = {
    "near_example_word": r"\b(dummy|e\.g|fake|for example|placeholder|replace|sample)\b"
}
_PATH_FEATURE_PATTERNS = {
    "path_is_illustrative": r"doc|example|fixture|mock|readme|sample|test",
    "path_is_generated": r"\.min\.|\.sum\z|dist/|lock|vendor",
    "path_is_settings": r"\.env|\.ini\z|\.ya?ml\z|conf|credential|secret|settings",
}

_FINDING_COLUMNS = ["path", "before", "value", "after"]


class SecretModel(NamedTuple):
    trees: list[str]
    dictionary: DataFrame


def build_corpus_dictionary(docs: DataFrame) -> DataFrame:
    """Build a ``word`` table of frequent ASCII corpus words (at least three occurrences) plus common code words."""
    word_pattern = rf"(?<![\p{{L}}\p{{N}}])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\p{{L}}\p{{N}}])"
    words = docs.select(
        F.explode(F.regexp_extract_all(text_of(), F.lit(word_pattern), 0)).alias("word")
    )
    counts = words.groupBy(F.lower("word").alias("word")).count()
    counts, total = materialise_measured(counts, "word-counts", F.sum("count"))
    frequent_words = counts.filter(
        F.col("count") >= max((total or 0) / DICTIONARY_WORDS, 3)
    ).select("word")
    code_words = docs.sparkSession.range(1).select(
        F.explode(F.lit(_CODE_WORDS)).alias("word")
    )
    return materialise_with_cleanup(
        frequent_words.unionByName(code_words).distinct(), "dictionary"
    )


def fit(
    findings: DataFrame, dictionary: DataFrame, max_findings: int = MAX_FINDINGS
) -> SecretModel:
    """Train on `candidates` labelled with a boolean ``is_secret``, using a dictionary from `build_corpus_dictionary`.

    At most ``max_findings`` distinct findings are sampled by hash. Unlabelled findings are skipped, and other nulls
    are treated as empty strings. If there are no labels, the model does not filter out any candidates.
    """
    labelled = (
        findings.select(*map(text_of, _FINDING_COLUMNS), "is_secret")
        .filter("is_secret IS NOT NULL")
        .distinct()
    )
    sampled = materialise_with_cleanup(
        labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings),
        "labelled-findings",
    )
    examples = materialise_with_cleanup(
        _with_features(sampled, dictionary), "finding-features"
    )
    return SecretModel(
        fit_forest(examples, examples.drop(*sampled.columns).columns, "is_secret"),
        dictionary,
    )


def candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return ``doc_id``, ``start`` (character offset), ``path``, ``before``, ``value`` and ``after`` per candidate.

    Null text yields no candidates, and a null path is treated as empty. Rows with the same id, text and path are
    deduplicated.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        def get_context(neighbour: Column) -> Column:
            """Extend the context across the adjacent candidate, since a long variable name is itself a candidate."""
            return F.concat_ws(
                "",
                F.get(gaps, neighbour),
                F.get(values, neighbour),
                F.get(gaps, neighbour + 1),
            )

        return F.transform(
            values,
            lambda value, index: F.struct(
                index.alias("index"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                F.right(get_context(index - 1), F.lit(CONTEXT_CHARS)).alias("before"),
                value.alias("value"),
                F.left(get_context(index + 1), F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split("text", _CANDIDATE_PATTERN),
                lambda gaps: build_candidates(values, gaps),
            ),
        )

    matches = let(
        F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0), add_context
    )
    exploded = select_with_row_key(
        docs, text_of(path_column).alias("path"), text_of()
    ).select(*ROW_KEY, "path", F.inline(matches))
    end_offset = F.sum("advance").over(
        Window.partitionBy(*ROW_KEY, "path").orderBy("index")
    )
    return exploded.distinct().select(
        "doc_id", (end_offset - F.length("value")).alias("start"), *_FINDING_COLUMNS
    )


def scan(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``value_sha256``, ``score`` and ``is_secret`` for all `candidates`.

    Raw values are omitted so that the report does not leak secrets.
    """
    features = _with_features(
        materialise_with_cleanup(candidates(docs, path_column), "secret-candidates"),
        model.dictionary,
    )
    return with_forest_score(features, model.trees, "score").select(
        "doc_id",
        "start",
        F.length("value").cast("bigint").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    def normalise_by_length(count: Column) -> Column:
        return count / F.greatest(F.length("value"), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return normalise_by_length(F.regexp_count("value", F.lit(pattern)))

    def match_patterns(text: Column, patterns: dict[str, str]) -> dict[str, Column]:
        return {
            name: text.rlike(f"(?i){pattern}") for name, pattern in patterns.items()
        }

    features = {
        "n_characters": F.length("value"),
        "class_transitions": match_rate(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
        ),
        "same_character_transitions": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "hex_digits": match_rate("[0-9a-fA-F]"),
        "separators": match_rate("[-_./]"),
        "dictionary_coverage": normalise_by_length(F.zeroifnull("covered")),
        **match_patterns(F.col("before"), _PREFIX_FEATURE_PATTERNS),
        **match_patterns(
            F.concat_ws(" ", "before", "after"), _CONTEXT_FEATURE_PATTERNS
        ),
        **match_patterns(F.col("path"), _PATH_FEATURE_PATTERNS),
    }
    hashed = findings.withColumn("digest", F.sha2("value", 256))
    joined = adaptive_join(
        hashed, _dictionary_coverage(hashed, dictionary), ["digest"], "left"
    )
    return joined.select(
        *findings.columns,
        *(value.cast("double").alias(name) for name, value in features.items()),
    )


def _dictionary_coverage(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the characters of each distinct value that are covered by a dictionary word."""
    letter_runs = F.regexp_extract_all(
        F.lower("value"), F.lit(f"(?=([a-z]{{0,{_LONGEST_WORD}}}))."), 1
    )
    suffixes = (
        findings.select("digest", "value")
        .distinct()
        .select("digest", F.posexplode(letter_runs))
    )
    suffixes = suffixes.filter(F.length("col") >= _SHORTEST_WORD)
    with_sizes = suffixes.withColumn(
        "size", F.explode(F.sequence(F.lit(_SHORTEST_WORD), F.length("col")))
    )
    words = with_sizes.withColumn("word", F.left("col", "size")).join(
        F.broadcast(dictionary), "word", "left_semi"
    )
    positions = words.select(
        "digest",
        F.explode(F.sequence("pos", F.col("pos") + F.col("size") - 1)).alias("place"),
    )
    return positions.groupBy("digest").agg(F.count_distinct("place").alias("covered"))
