import random
from collections import Counter

import pytest

from funnelhouse.llm import pieces, queries
from funnelhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
    with_suffix_sums,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_ids,
    random_sentence,
    tally,
)

MODEL = queries.load_piece_model()


def reference_histogram(lengths):
    def build_row(n):
        tail_lengths = [length for length in lengths if length >= n]
        retained_tokens = sum(min(length, n) for length in lengths)
        cumulative_docs = sum(length <= n for length in lengths)
        return (
            n,
            lengths.count(n),
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            retained_tokens,
            cumulative_docs / len(lengths),
        )

    return Counter(map(build_row, set(lengths)))


@pytest.fixture(scope="module")
def counted(spark):
    rng = random.Random(1)
    texts = [
        random_sentence(rng, rng.choice([1, 2, 3, 40, 2000, 5000])) for _ in range(91)
    ]
    docs = make_corpus(
        spark, with_ids([*texts, *EDGE_CASE_TEXTS]) + [(None, "twice")] * 2
    )
    return length_histogram(docs, MODEL), sorted(
        len(row.ids) for row in pieces.encode(docs, MODEL).collect()
    )


def test_histogram_matches_brute_force(counted):
    histogram, lengths = counted
    assert tally(histogram) == reference_histogram(lengths)


def test_histograms_are_mergeable(counted):
    histogram, lengths = counted
    assert tally(
        with_suffix_sums(histogram.unionByName(histogram))
    ) == reference_histogram(lengths * 2)


def test_truncation_stats_for_arbitrary_context_limits(counted):
    histogram, lengths = counted
    limits = [0, 2, 3, 100, lengths[60], 4096, lengths[-1], 10**9]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (limit, sum(length > limit for length in lengths), n, sum(lengths) - n)
        for limit, n in retained_tokens.items()
    ]
    assert tally(truncation_stats(histogram, limits)) == Counter(expected)


def test_quantiles_are_exact(counted):
    histogram, lengths = counted
    assert len(lengths) == 100
    expected = {
        0.0: lengths[0],
        0.07: lengths[6],
        0.555: lengths[55],
        0.9: lengths[89],
        1.0: lengths[99],
    }
    assert dict(length_quantiles(histogram, list(expected)).collect()) == expected


def test_empty_corpus(spark):
    assert length_histogram(make_corpus(spark, []), MODEL).collect() == []
