import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm import jaccard_join
from funnelhouse.llm.jaccard_join import (
    NEAR_DUPLICATE_SIMILARITY,
    near_duplicate_groups,
    find_similar_pairs,
    drop_near_duplicates,
)
from funnelhouse.llm.parity_sketch import Similarity, bit_sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    make_corpus,
    apply_random_edits,
    with_ids,
    random_words,
    random_sentence,
    tally,
)


def reference_shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def varied_texts(seed):
    """Generate clusters and chains of texts near the similarity threshold, with lengths straddling band boundaries."""
    rng, texts = random.Random(seed), []
    for size in (5, 8, 9, 12, 19, 20, 35, 37, 66, 70, 130, 140, 270, 1030):
        words = random_words(rng, size)
        texts += [
            words,
            words + random_words(rng, (size - 4) // 4),
            words + random_words(rng, (size - 4) // 4 + 1),
        ]
        texts += [
            apply_random_edits(rng, words, rng.randint(1, 1 + size // 40))
            for _ in range(4)
        ]
    cluster_words, chain_words, boilerplate = (
        random_words(rng, 140),
        random_words(rng, 90),
        random_words(rng, 40),
    )
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(40)]
    texts += [boilerplate + random_words(rng, rng.randint(2, 30)) for _ in range(40)]
    texts = [" ".join(words) for words in texts] + [
        "a " * 5,
        "a " * 9,
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "b a",
    ]
    rng.shuffle(texts)
    return list(dict.fromkeys(texts)) + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("similarity", "pack_bytes"),
    [(NEAR_DUPLICATE_SIMILARITY, 4000), (Similarity(2, 50), 2**17)],
)
def test_components_match_brute_force(spark, similarity, pack_bytes):
    texts = varied_texts(pack_bytes)
    texts += texts[::9] + EDGE_CASE_TEXTS
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    labels = list(range(len(texts)))
    for left_id, right_id in reference_similar_pairs(shingle_sets, similarity.percent):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = [min_label if label == max_label else label for label in labels]
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    )
    assert (
        tally(
            near_duplicate_groups(
                make_corpus(spark, with_ids(texts)), similarity, pack_bytes
            )
        )
        == expected
    )


def test_similar_pairs_match_brute_force(spark):
    texts = varied_texts(1)
    expected_pairs = reference_similar_pairs(
        [reference_shingles(text, 5) for text in texts], 80
    )
    assert 0.8 in expected_pairs.values()
    result = find_similar_pairs(
        make_corpus(spark, with_ids(texts + texts[:30])), pack_bytes=20_000
    )
    assert tally(result) == Counter(
        (*pair, jaccard) for pair, jaccard in expected_pairs.items()
    )


def test_similar_row_counts_match_brute_force(spark):
    texts = varied_texts(5)
    texts += texts[::7] + texts[:1] * 11 + EDGE_CASE_TEXTS
    degrees = Counter(
        doc_id
        for pair in reference_similar_pairs(
            [reference_shingles(text, 5) for text in texts], 80
        )
        for doc_id in pair
    )
    result = jaccard_join.count_similar_rows(
        make_corpus(spark, with_ids(texts)), pack_bytes=20_000
    )
    assert tally(result) == Counter(
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    )


def test_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [text for text in varied_texts(2)[:60] if text]
    hashes = list(NEAR_DUPLICATE_SIMILARITY.shingle_hashes(pa.array(texts)))
    for (left, left_hashes), (right, right_hashes) in combinations(
        zip(texts, hashes), 2
    ):
        distance = np.bitwise_count(
            bit_sketch(left_hashes, 512) ^ bit_sketch(right_hashes, 512)
        ).sum()
        assert distance <= len(
            reference_shingles(left, 5) ^ reference_shingles(right, 5)
        )


def test_near_duplicate_cluster_is_grouped_without_comparing_packs(spark, monkeypatch):
    pack_pair_dfs = []
    original_fn = jaccard_join._meetings
    monkeypatch.setattr(
        jaccard_join,
        "_meetings",
        lambda postings: pack_pair_dfs.append(original_fn(postings))
        or pack_pair_dfs[0],
    )
    rng = random.Random(3)
    words = random_words(rng, 200)
    docs = make_corpus(
        spark,
        with_ids(" ".join(apply_random_edits(rng, words, 1)) for _ in range(3000)),
    )
    assert tally(near_duplicate_groups(docs), "component_id", "component_size") == {
        (0, 3000): 3000
    }
    assert pack_pair_dfs[0].count() == 0


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    text, other_text, null_id_text, long_text = (
        random_sentence(rng, size) for size in (60, 60, 60, 100_000)
    )
    expected_rows = [
        (3, text),
        (3, other_text),
        (None, null_id_text),
        (5, None),
        (5, None),
        (6, ""),
        (7, ""),
        (8, long_text),
    ]
    duplicate_rows = [
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (None, null_id_text),
        (9, f"intro {long_text}"),
    ]
    docs = make_corpus(spark, duplicate_rows + expected_rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and tally(
        deduped_df, "doc_id", "text"
    ) == Counter(expected_rows)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 0, 1, 1)])]
)
def test_corpus_without_words(spark, rows, expected):
    assert tally(near_duplicate_groups(make_corpus(spark, rows))) == Counter(expected)
