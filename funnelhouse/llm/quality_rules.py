"""Document quality rules, recorded in a ledger of text metrics and failure bitmasks.

The text is scanned once. Policies are bitmasks over the rules, so applying a new policy or measuring a rule's
impact only needs the stored ledger. Only built-in functions are used, and no text is shuffled.
"""

from collections.abc import Callable
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.frames import doc_id, let, text_of, row_struct


class Rule(IntFlag):
    """Bit flags for the quality rules. Stored ledgers depend on these values: add new ones, but never reuse one."""

    TOO_SHORT = 1 << 0
    REPEATED_WORDS = 1 << 1
    SYMBOLS = 1 << 2
    REPEATED_LINES = 1 << 3
    WORD_LENGTH = 1 << 4
    FEW_LETTERS = 1 << 5
    CAPITALS = 1 << 6
    BULLETS = 1 << 7
    ELLIPSES = 1 << 8


BASE_RULES = Rule.TOO_SHORT | Rule.REPEATED_WORDS
_NOISE_RULES = Rule.SYMBOLS | Rule.WORD_LENGTH | Rule.FEW_LETTERS | Rule.CAPITALS
_LAYOUT_RULES = Rule.REPEATED_LINES | Rule.BULLETS | Rule.ELLIPSES

# Rules enforced by each policy version. Published versions must not change.
POLICIES = {
    1: BASE_RULES,
    2: BASE_RULES | _NOISE_RULES,
    3: BASE_RULES | _NOISE_RULES | _LAYOUT_RULES,
}
CURRENT_POLICY = 3

_FAILURE_CONDITIONS = {
    Rule.TOO_SHORT: "n_words < 50",
    Rule.REPEATED_WORDS: "100 * n_repeat_words > 50 * n_words",
    Rule.SYMBOLS: "100 * n_symbols > 10 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 50 * n_lines",
    Rule.WORD_LENGTH: "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    Rule.FEW_LETTERS: "100 * n_letterless_words > 30 * n_words",
    Rule.CAPITALS: "100 * n_capitals > 40 * word_chars",
    Rule.BULLETS: "100 * n_bullet_lines > 90 * n_lines",
    Rule.ELLIPSES: "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
}

_REPEAT_WINDOW = 3

_ColumnTransform = Callable[[Column], Column]


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and a ``failed_rules`` bitmask for each input row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in three-word windows that occur more than once in the text.
    Null text is treated as empty: all metrics are zero and only `Rule.TOO_SHORT` fails. Rows are evaluated
    independently, so null ids and duplicate rows are preserved.
    """
    return _evaluate_rules(docs, doc_id())


def apply_policy(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``policy_version`` to a ledger."""
    flags = {
        "base_failed": _failed_rule_bits(BASE_RULES) != 0,
        "kept": _failed_rule_bits(POLICIES[version]) == 0,
    }
    return ledger.withColumns(flags | {"policy_version": F.lit(version)})


def rule_ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Count the documents and words that fail each rule, and those the policy would keep with and without it.

    The ledger is first aggregated by bitmask. An empty ledger returns no rows.
    """
    policy = POLICIES[version]
    masks = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    outcomes = [
        F.struct(
            F.lit(rule.name.lower()).alias("rule"),
            F.lit(rule in policy).alias("enforced"),
            (_failed_rule_bits(rule) != 0).alias("failing"),
            (_failed_rule_bits(policy | rule) == 0).alias("kept_with"),
            (_failed_rule_bits(policy & ~rule) == 0).alias("kept_without"),
        )
        for rule in Rule
    ]
    totals = [
        F.sum(F.when(F.col(outcome), F.col(unit)).otherwise(0)).alias(
            f"{unit}_{outcome}"
        )
        for unit in ("documents", "words")
        for outcome in ("failing", "kept_with", "kept_without")
    ]
    return (
        masks.select("documents", "words", F.inline(F.array(*outcomes)))
        .groupBy("rule", "enforced")
        .agg(*totals)
    )


def filter_by_policy(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, preserving all columns."""
    return (
        apply_policy(_evaluate_rules(docs, row_struct()), version)
        .filter("kept")
        .select("row.*")
    )


def _failed_rule_bits(rules: Rule) -> Column:
    return F.col("failed_rules").bitwiseAND(int(rules))


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so the metrics are computed once however often they are referenced.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(let(text_of(), _compute_text_metrics)))
    )
    bits = [
        F.when(F.expr(condition), int(rule)).otherwise(0)
        for rule, condition in _FAILURE_CONDITIONS.items()
    ]
    return metrics.withColumn(
        "failed_rules",
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).cast("bigint"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_letterless_words": F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(
                    lines, lambda line: F.right(line, F.lit(4)).rlike(r"(\.{3}|…)\s?\z")
                )
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, finding candidates by hash and verifying them by exact comparison.

    Each sort key packs a window and its start offset into one number or string. Structs would be many times slower
    here because these expressions are interpreted.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    candidates = _duplicate_window_starts(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW),
        key=lambda start: F.shiftleft(F.xxhash64(*get_window(start)), 32) + start,
        window_of=lambda key: F.shiftright(key, 32),
        start_of=lambda key: key.bitwiseAND(2**31 - 1),
    )
    duplicates = _duplicate_window_starts(
        candidates,
        key=lambda start: F.concat_ws(" ", *get_window(start), start.cast("string")),
        window_of=lambda key: F.substring_index(key, " ", _REPEAT_WINDOW),
        start_of=lambda key: F.substring_index(key, " ", -1),
    )
    positions = F.transform(
        duplicates,
        lambda start: F.array(*(start + offset for offset in range(_REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _duplicate_window_starts(
    starts: Column,
    key: _ColumnTransform,
    window_of: _ColumnTransform,
    start_of: _ColumnTransform,
) -> Column:
    """Return the ``starts`` of duplicate windows, found by sorting the keys and comparing adjacent ones."""

    def find_duplicates(keys: Column) -> Column:
        def get_pair_starts(index: Column) -> Column:
            return F.array(
                start_of(keys[index - 1]).cast("int"), start_of(keys[index]).cast("int")
            )

        indices = F.slice(
            F.sequence(F.lit(1), F.size(keys)),
            1,
            F.greatest(F.size(keys) - 1, F.lit(0)),
        )
        duplicate_indices = F.filter(
            indices, lambda index: window_of(keys[index]) == window_of(keys[index - 1])
        )
        return F.array_distinct(
            F.flatten(F.transform(duplicate_indices, get_pair_starts))
        )

    return let(F.sort_array(F.transform(starts, key)), find_duplicates)
