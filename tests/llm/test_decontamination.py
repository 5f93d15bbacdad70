import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.decontamination import (
    MIN_EDITED_WORDS,
    flag_contamination,
    find_matches,
    substring_edit_distance,
    drop_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    with_ids,
    random_words,
    random_sentence,
    tally,
)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.25, 10**6), (0.1, 1000), (0, 10**6)]
)
def test_matches_equal_brute_force(spark, error_rate, block_bytes):
    rng = random.Random(1)
    items = [random_words(rng, rng.randint(3, 70)) for _ in range(8)] + [
        rng.choices("ab", k=20),
        ["la"] * 15,
    ]
    docs = [rng.choices("ab", k=40), ["la"] * 300]
    for _ in range(80):
        edited_item = apply_random_edits(
            rng, item := rng.choice(items), rng.randint(0, len(item) // 3)
        )
        docs.append(
            random_words(rng, rng.choice([0, 20]))
            + edited_item
            + random_words(rng, rng.choice([0, 20]))
        )
    expected = Counter(
        (doc_id, item_id, distance)
        for doc_id, words in with_ids(docs)
        for item_id, item in with_ids(items)
        if (distance := reference_edit_distance(item, words))
        <= (len(item) >= MIN_EDITED_WORDS) * int(len(item) * error_rate)
    )
    input_dfs = make_corpus(spark, with_ids(map(" ".join, docs))), benchmark(
        spark, with_ids(map(" ".join, items))
    )
    assert (
        tally(
            find_matches(*input_dfs, error_rate, block_bytes),
            "doc_id",
            "item_id",
            "distance",
        )
        == expected
    )
    assert 0 < len(expected) < len(docs)


def test_handles_edge_cases_and_ignores_case_and_punctuation(spark):
    rng = random.Random(2)
    item = random_words(rng, 20)
    cjk_text = "甲乙丙丁戊己庚辛壬癸子丑寅卯"
    items = benchmark(
        spark,
        [
            (3, " ".join(item)),
            (2, " ".join(item)),
            (2, " ".join(item)),
            (4, None),
            (5, "?!"),
            (None, cjk_text),
        ],
    )
    uppercase_text = "“" + ",\n".join(item).upper() + "”"
    partial_match_rows = [(20, " ".join(item[:10])), (21, " ".join(item[10:]))]
    contaminated_rows = [
        (None, uppercase_text),
        (None, uppercase_text),
        (0, f"{random_sentence(rng, 100_000)} {uppercase_text}"),
        (30, f"天地{cjk_text}人"),
    ]
    clean_rows = with_ids(EDGE_CASE_TEXTS) + partial_match_rows
    docs = make_corpus(spark, clean_rows + contaminated_rows, partitions=1)
    expected = [(doc_id, False, 0, None, None) for doc_id, _ in clean_rows]
    expected += [
        (None, True, 2, 2, 0),
        (None, True, 2, 2, 0),
        (0, True, 2, 2, 0),
        (30, True, 1, None, 0),
    ]
    assert tally(flag_contamination(docs, items)) == Counter(expected)
    decontaminated_docs = drop_contaminated(docs, items)
    assert decontaminated_docs.dtypes == docs.dtypes and tally(
        decontaminated_docs, "doc_id", "text"
    ) == Counter(clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            make_corpus(spark, []), benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_corpus(spark, with_ids(EDGE_CASE_TEXTS)), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, None)]), benchmark(spark, [(1, "a b")])
        ).count()
        == 1
    )
