import hashlib
import random
from collections import Counter

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.substring_dedup import (
    BLOCK_WORDS,
    Passage,
    PassageIndex,
    dedup_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    make_corpus,
    apply_random_edits,
    with_ids,
    get_executed_plan,
    random_words,
    random_sentence,
    tally,
)


def reference_dedup(rows, window):
    docs = [(doc_id, tuple(WORD.findall(text or ""))) for doc_id, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for _, words in docs
        for start in range(len(words) - window + 1)
    )
    for doc_id, words in docs:
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def assert_matches_reference(spark, rows, window, **options):
    actual_rows = dedup_substrings(
        make_corpus(spark, rows), window, **options
    ).collect()
    assert Counter((*row[:3], row.text) for row in actual_rows) == Counter(
        reference_dedup(rows, window)
    )
    for row in actual_rows:
        assert sum(span.end - span.start for span in row.spans) == row.n_removed
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


@pytest.mark.parametrize(
    ("window", "block_words"),
    [(1, BLOCK_WORDS), (7, BLOCK_WORDS), (12, BLOCK_WORDS), (12, 60)],
)
def test_repetitive_texts_match_brute_force(spark, window, block_words):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab" if window > 7 else "abcd", k=rng.randrange(90)))
        for _ in range(60)
    ]
    assert_matches_reference(
        spark, with_ids([*texts, *EDGE_CASE_TEXTS]), window, block_words=block_words
    )


@pytest.mark.parametrize("block_words", [BLOCK_WORDS, 200])
def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark, block_words):
    rng = random.Random(1)
    below_threshold, at_threshold, passage, intra_doc_repeat = (
        random_words(rng, size) for size in (34, 35, 200, 40)
    )
    shared_passages = (
        [below_threshold] * 60
        + [at_threshold] * 2
        + [apply_random_edits(rng, passage, rng.randrange(4)) for _ in range(20)]
    )
    texts = [
        "\n".join(
            [
                random_sentence(rng, 30),
                rng.choice(" \t").join(words),
                random_sentence(rng, 30),
            ]
        )
        for words in shared_passages
    ]
    texts += [
        " ".join([*intra_doc_repeat, "and", *intra_doc_repeat]),
        "la " * 35,
        "do " * 36,
        "re mi " * 30_000,
        random_sentence(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = random_sentence(rng, 40)
    null_id_text = f"{random_sentence(rng, 5)} {' '.join(passage)}"
    rows = with_ids(texts) + [
        (500, duplicate_text),
        (500, duplicate_text),
        (500, random_sentence(rng, 40)),
        (None, null_id_text),
        (None, None),
    ]
    assert_matches_reference(spark, rows, 35, block_words=block_words)


def test_finds_window_spanning_factor_boundary():
    index = PassageIndex(window=3)
    for text in ("abcd", "cde"):
        assert list(index.factor(Passage((), 0, tuple(text)))) == []
    factors = index.factor(Passage((), 0, tuple("abcde")))
    assert [
        (start, "".join(source.words), length) for start, source, _, length in factors
    ] == [(0, "abcd", 4), (2, "cde", 3)]


def test_sample_documents_match_brute_force(spark, sample_folder):
    rows = (
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_dedup(rows, 35)
    )
    result = queries.repeated_substrings(spark, sample_folder)
    assert tally(result) == expected
    assert "CartesianProduct" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words(spark, rows):
    assert_matches_reference(spark, rows, 35)
