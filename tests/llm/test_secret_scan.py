"""Tests for secret scanning. All credentials in this file are synthetic test data."""

import hashlib
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelhouse.llm import secret_scan
from funnelhouse.llm.forest import fit_forest, with_forest_score
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_ids,
    uses_python_udf,
    random_sentence,
    tally,
)

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
WORDS = ["market", "river", "window", "garden", "silver", "engine"]


def noise(rng, length, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=length))


def random_finding(rng):
    """Generate a labelled secret, or a false positive that differs only in its context, path or value."""
    token = noise(rng, rng.randint(20, 44))
    compound_word = "".join(rng.choices(WORDS, k=4))
    cases = [
        ("src/app.py", 'token = "', token, True),
        (
            "src/app.py",
            "password: ",
            noise(rng, len(compound_word), string.ascii_lowercase),
            True,
        ),
        ("src/app.py", 'commit = "', token, False),
        ("tests/app.py", 'token = "', token, False),
        ("src/app.py", "password: ", compound_word, False),
    ]
    path, before, value, is_secret = rng.choice(cases)
    return (
        path,
        f"{random_sentence(rng, 3)} {before}",
        value,
        f'" {random_sentence(rng, 3)}',
        is_secret,
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    return secret_scan.build_corpus_dictionary(
        make_corpus(
            spark, with_ids([" ".join(WORDS).title() + " 1abcd"] * 3 + ["rare", None])
        )
    )


@pytest.fixture(scope="module")
def model(spark, dictionary):
    rng = random.Random(1)
    rows = [random_finding(rng) for _ in range(600)] + [
        (None, None, None, None, False),
        ("a", "b", "c", "d", None),
    ]
    return secret_scan.fit(spark.createDataFrame(rows, FINDINGS_SCHEMA), dictionary)


def test_dictionary_contains_frequent_whole_words(dictionary):
    words = {row.word for row in dictionary.collect()}
    assert {*WORDS, "password"} <= words and not {"rare", "abcd"} & words


def test_classifies_held_out_findings_correctly(spark, model):
    rng = random.Random(2)
    findings = [random_finding(rng) for _ in range(300)]
    rows = [
        (doc_id, path, before + value + after)
        for doc_id, (path, before, value, after, _) in enumerate(findings)
    ]
    report = secret_scan.scan(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string"), model
    )
    expected = Counter(
        (
            doc_id,
            len(before),
            len(value),
            hashlib.sha256(value.encode()).hexdigest(),
            is_secret,
        )
        for doc_id, (_, before, value, _, is_secret) in enumerate(findings)
    )
    assert tally(report.drop("score")) == expected
    assert not uses_python_udf(report)


def test_candidate_offsets_match_values(spark):
    rng = random.Random(3)
    values = [
        noise(rng, 30),
        noise(rng, 42) + "==",
        "p4$$w0rd!",
        ".".join(noise(rng, 24) for _ in range(3)),
        noise(rng, 9),
    ]
    text = "{} 🎓 key='{}' pwd: {}, Bearer {}. See db://me:{}@host and https://host.invalid/a a=short".format(
        *values
    )
    long_text = " ".join(noise(rng, 20) for _ in range(20_000))
    candidates = secret_scan.candidates(
        make_corpus(spark, [(1, text), (1, text), (None, text), (2, long_text)])
    ).collect()
    assert Counter(row.doc_id for row in candidates) == {1: 5, None: 5, 2: 20_000}
    assert {row.value for row in candidates if row.doc_id == 1} == set(values)
    assert all(
        (long_text if row.doc_id == 2 else text).startswith(row.value, row.start)
        for row in candidates
    )


def test_long_variable_name_is_used_as_context(spark, model):
    value = noise(random.Random(5), 32)
    names = ["PAYMENT_SERVICE_ACCESS_TOKEN", "PAYMENT_SERVICE_LATEST_COMMIT"]
    docs = make_corpus(
        spark, with_ids(f'export {name} = "{value}" now' for name in names)
    )
    candidates_df = secret_scan.candidates(docs).filter(F.col("value") == value)
    assert tally(candidates_df, "before", "after") == Counter(
        (f'export {name} = "', '" now') for name in names
    )
    predictions_df = secret_scan.scan(docs, model).filter("length = 32")
    assert tally(predictions_df, "doc_id", "is_secret") == {(0, True): 1, (1, False): 1}


def test_scan_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    trailing_secret_text = f'{random_sentence(rng, 100_000)} token = "{noise(rng, 30)}"'
    docs = make_corpus(
        spark, with_ids([*EDGE_CASE_TEXTS, trailing_secret_text])
    ).withColumn("source", F.lit(None))
    findings_by_doc = {
        row.doc_id: row for row in secret_scan.scan(docs, model).collect()
    }
    assert set(findings_by_doc) == {6, 7} and findings_by_doc[6].length == 20_000
    assert (
        findings_by_doc[7].is_secret
        and findings_by_doc[7].start == len(trailing_secret_text) - 31
    )


def test_empty_tables(spark):
    empty_df = make_corpus(spark, [])
    untrained_model = secret_scan.fit(
        spark.createDataFrame([], FINDINGS_SCHEMA),
        secret_scan.build_corpus_dictionary(empty_df),
    )
    assert secret_scan.scan(empty_df, untrained_model).count() == 0
    assert tally(
        secret_scan.scan(make_corpus(spark, [(1, "a" * 30)]), untrained_model),
        "score",
        "is_secret",
    ) == {(1.0, True): 1}


def test_forest_learns_feature_interactions(spark):
    points_df = spark.range(2000).selectExpr(
        "id", "pmod(hash(id), 100) / 100 AS x", "pmod(hash(-id), 100) / 100 AS y"
    )
    points_df = points_df.withColumn("same_side", F.expr("(x < 0.5) = (y < 0.5)"))
    scored_df = with_forest_score(
        points_df.filter("id >= 1500"),
        fit_forest(points_df.filter("id < 1500"), ["x", "y"], "same_side"),
        "p",
    )
    assert scored_df.filter("(p >= 0.5) = same_side").count() >= 470
