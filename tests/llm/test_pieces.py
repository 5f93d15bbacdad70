import hashlib
import os
import random
import struct
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from funnelhouse.llm import pieces, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_ids,
    get_executed_plan,
    tally,
)

MODEL = queries.load_piece_model()
ENCODER = pieces.Encoder(MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE),
    add_bos=True,
    add_eos=True,
)

FRAGMENTS = st.one_of(
    st.sampled_from(sorted(MODEL.ids)),
    st.text(max_size=3),
    st.sampled_from([" ", "▁", "<s>", "\n"]),
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4))
def test_encode_matches_sentencepiece_for_arbitrary_text(texts):
    expected = REFERENCE_TOKENIZER.encode(texts, num_threads=1)
    assert ENCODER.encode(pa.array(texts)).to_pylist() == expected
    assert ENCODER.count(pa.array(texts)).to_pylist() == [len(ids) for ids in expected]


def test_encode_matches_sentencepiece_for_full_vocabulary_and_tied_merges():
    repetitive_texts = [
        f"{affix}{unit * count}{affix}"
        for unit in (*" -=*.a0", "ab", "\t ")
        for count in range(70)
        for affix in ("", "x")
    ]
    texts = [*repetitive_texts, *MODEL.ids, *(f"\n{piece}" for piece in MODEL.ids)]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_ENTRIES", 1)
    for text in ("tokenizers tokenize", "tokenizers again"):
        assert ENCODER.encode(pa.array(["", text])[1:]).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]


def test_round_trip_of_edge_case_rows(spark):
    long_word = "".join(random.Random(1).choices("abcdefgh漢", k=300_000))
    rows = (
        with_ids([*EDGE_CASE_TEXTS, " lead", "a▁b", long_word, "word " * 500_000])
        + [(None, "twice")] * 2
    )
    encoded_df = pieces.encode(make_corpus(spark, rows), MODEL)
    actual = Counter(
        (row[0], tuple(row[1]), row[2])
        for row in encoded_df.select("*", pieces.decode_ids("ids", MODEL)).collect()
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, tuple(ids), REFERENCE_TOKENIZER.decode(ids))
        for doc_id, ids in expected
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark):
    rng = random.Random(2)
    id_pool = (
        [0, 1, 2] * 30
        + [MODEL.ids[" "]] * 30
        + MODEL.byte_ids
        + rng.sample(sorted(MODEL.ids.values()), 200)
    )
    id_sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None]], "ids array<int>"
    )
    for ids, text in ids_df.select("ids", pieces.decode_ids("ids", MODEL)).collect():
        assert text == REFERENCE_TOKENIZER.decode(ids or []), ids


def test_sample_document_digests_match_sentencepiece(spark, sample_folder):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = queries.piece_round_trip(spark, sample_folder)
    docs = queries.read_table(spark, sample_folder, "documents").collect()
    assert tally(result) == Counter(
        build_expected_row(row.doc_id, row.text) for row in docs
    )
    assert "Exchange" not in get_executed_plan(result)


def test_empty_corpus(spark):
    assert (
        pieces.encode(make_corpus(spark, []), MODEL)
        .select(pieces.decode_ids("ids", MODEL))
        .collect()
        == []
    )
