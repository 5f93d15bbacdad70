import random
import re
from collections import Counter

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.quality_rules import (
    POLICIES,
    Rule,
    rule_ablation,
    apply_policy,
    filter_by_policy,
    build_quality_ledger,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    make_corpus,
    with_ids,
    get_executed_plan,
    random_words,
    uses_python_udf,
    random_sentence,
    tally,
)


def reference_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def offenders():
    """Map each rule to a text that fails only that rule."""
    rng = random.Random(1)
    return {
        Rule(0): random_sentence(rng, 50),
        Rule.TOO_SHORT: random_sentence(rng, 49),
        Rule.REPEATED_WORDS: " ".join(random_words(rng, 30) * 2),
        Rule.SYMBOLS: "## ".join(random_words(rng, 60)),
        Rule.REPEATED_LINES: random_sentence(rng, 90) + "\nagain" * 5,
        Rule.WORD_LENGTH: " ".join(word * 4 for word in random_words(rng, 60)),
        Rule.FEW_LETTERS: " ".join(map(str, range(100, 160))),
        Rule.CAPITALS: random_sentence(rng, 60).upper(),
        Rule.BULLETS: "\n".join(f"- {random_sentence(rng, 9)}" for _ in range(8)),
        Rule.ELLIPSES: "\n".join(f"{random_sentence(rng, 9)}..." for _ in range(8)),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    symbols = ["a", "b", "é", "#", "<|", "🎓", " ", " ", " ", "\n", "\t", "\r"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(400))) for _ in range(150)]
    rows = with_ids([*texts, *EDGE_CASE_TEXTS, "a a a", "a a a a", "a " * 100_000]) + [
        (None, "x"),
        (None, "x"),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = tally(
        apply_policy(build_quality_ledger(make_corpus(spark, rows))), "doc_id", *columns
    )
    assert actual == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark, offenders):
    assert set(offenders) == {Rule(0), *Rule}
    rows = [(int(rule), text) for rule, text in offenders.items()] + [
        (int(Rule.TOO_SHORT), None)
    ]
    assert all(
        row.failed_rules == row.doc_id
        for row in build_quality_ledger(make_corpus(spark, rows)).collect()
    )


@pytest.mark.parametrize("version", POLICIES)
def test_policy_filters_only_on_enabled_rules(spark, offenders, version):
    docs = make_corpus(spark, [(int(rule), text) for rule, text in offenders.items()])
    filtered_df = filter_by_policy(docs, version)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        int(rule) for rule in offenders if not rule & POLICIES[version]
    }


def test_ablation_reports_marginal_impact_of_each_rule(spark):
    too_short_bit = int(Rule.TOO_SHORT)
    symbols_bit = int(Rule.SYMBOLS)
    bullets_bit = int(Rule.BULLETS)
    ledger_rows = [
        (0, 100),
        (0, 200),
        (too_short_bit, 10),
        (too_short_bit | symbols_bit, 20),
        (symbols_bit, 300),
        (bullets_bit, 400),
    ]
    report = {
        row.rule: row[1:]
        for row in rule_ablation(
            spark.createDataFrame(ledger_rows, ["failed_rules", "n_words"]), 2
        ).collect()
    }
    assert len(report) == len(Rule)
    assert report["symbols"] == (True, 2, 3, 4, 320, 700, 1000)
    assert report["bullets"] == (False, 1, 2, 3, 400, 300, 700)


def test_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert (
        build_quality_ledger(docs).count()
        == rule_ablation(build_quality_ledger(docs)).count()
        == filter_by_policy(docs).count()
        == 0
    )


def test_filter_computes_metrics_once_without_shuffle_or_python_udf(
    spark, sample_folder
):
    filtered_df = filter_by_policy(
        queries.read_table(spark, sample_folder, "documents")
    )
    assert get_executed_plan(filtered_df).count("xxhash64") == 1
    assert "Exchange" not in get_executed_plan(filtered_df) and not uses_python_udf(
        filtered_df
    )


def test_filter_results_match_quality_labels(spark, sample_folder):
    labelled_df = queries.quality_verdicts(spark, sample_folder).join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    )
    assert set(tally(labelled_df.filter("n_words >= 50"), "quality", "kept")) == {
        (1, True),
        (0, False),
    }
