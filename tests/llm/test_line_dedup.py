import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelhouse.llm import line_dedup
from funnelhouse.llm.line_dedup import (
    split_chunks,
    dedup_lines,
    remove_duplicate_chunks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    make_corpus,
    with_ids,
    get_executed_plan,
    uses_python_udf,
    random_sentence,
    tally,
)


def random_lines(rng, count):
    return [random_sentence(rng, 4) for _ in range(count)]


def chunk_texts(spark, texts, radius=1):
    return dict(
        make_corpus(spark, with_ids(texts))
        .select("text", split_chunks(F.col("text"), radius))
        .collect()
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_chunking_is_lossless_and_shift_resistant(spark, radius):
    rng = random.Random(1)
    passage = random_lines(rng, 300)
    texts = [
        "\n".join([*random_lines(rng, shift), *passage, *random_lines(rng, 7 - shift)])
        for shift in range(6)
    ]
    chunks_by_text = chunk_texts(spark, texts, radius)
    for text in texts:
        assert "\n".join(chunks_by_text[text]) == text
        assert min(chunk.count("\n") for chunk in chunks_by_text[text]) >= radius
        assert 300 / len(chunks_by_text[text]) == pytest.approx(2 * radius + 1, rel=0.2)
        assert len(set(chunks_by_text[text]) - set(chunks_by_text[texts[0]])) <= 7


def test_keeps_first_occurrence_of_duplicate_chunks(spark):
    rng = random.Random(2)
    passages = [random_lines(rng, rng.randint(1, 12)) for _ in range(8)] + [
        [""],
        ["same"] * 6,
    ]
    texts = [
        "\n".join(
            sum(rng.choices([*passages, random_lines(rng, 2)], k=rng.randint(1, 6)), [])
        )
        for _ in range(80)
    ]
    texts += EDGE_CASE_TEXTS * 2
    chunks_by_text = chunk_texts(spark, texts)
    seen = set()
    expected = Counter()
    for doc_id, text in with_ids(texts):
        retained_chunks = []
        for chunk in chunks_by_text[text] or []:
            if (
                chunk not in seen
                or sum(bool(WORD.search(line)) for line in chunk.split("\n")) < 2
            ):
                retained_chunks.append(chunk)
            seen.add(chunk)
        n_chunks = len(chunks_by_text[text] or [])
        expected[
            doc_id,
            text and "\n".join(retained_chunks),
            n_chunks,
            n_chunks - len(retained_chunks),
        ] += 1
    result = dedup_lines(make_corpus(spark, with_ids(texts)))
    assert tally(result) == expected
    assert sum(key[3] for key in expected) > 100
    assert not uses_python_udf(result)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        line_dedup.F,
        "xxhash64",
        lambda col, *cols: (
            F.lit(0) if str(col) == "chunk" else original_xxhash64(col, *cols)
        ),
    )
    rng = random.Random(3)
    texts = ["\n".join(random_lines(rng, 9)) for _ in range(5)]
    result = dedup_lines(make_corpus(spark, with_ids([*texts, texts[0]])))
    assert tally(result, "doc_id", "text") == Counter(with_ids([*texts, ""]))


def test_drops_duplicate_documents_and_preserves_schema(spark):
    rng = random.Random(4)
    text, other_text, long_text = (
        "\n".join(random_lines(rng, count)) for count in (9, 9, 30_000)
    )
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (None, text),
        (5, other_text),
        (8, None),
        (9, long_text),
    ]
    docs = make_corpus(
        spark,
        rows + [(doc_id, text) for doc_id in range(10, 2000)] + [(2000, long_text)],
    )
    deduped_df = remove_duplicate_chunks(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert tally(deduped_df, "doc_id", "text") == Counter(
        [(5, text), (5, text), (5, other_text), (8, None), (9, long_text)]
    )


def test_text_column_is_scanned_once(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deduped_df = remove_duplicate_chunks(
        session.read.parquet(f"{sample_folder}/documents.parquet")
    )
    assert len(re.findall("FileScan .*text#", get_executed_plan(deduped_df))) == 1


def test_empty_corpus(spark):
    assert dedup_lines(make_corpus(spark, [])).count() == 0
