import random

import numpy as np
import pytest

from funnelhouse.llm import queries, recurrent, toxicity
from tests.compare import data_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_ids,
    random_words,
    random_sentence,
    tally,
)


def random_insult(rng):
    """Generate a synthetic toxic word from one of two stems and a random suffix that rarely repeats."""
    return rng.choice(["grux", "skarn"]) + random_words(rng, 1)[0]


def text_with_insults(rng, n_words, n_insults):
    words = random_words(rng, n_words)
    for _ in range(n_insults):
        words.insert(rng.randint(0, len(words)), random_insult(rng))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    toxic_labels = [int(i % 5 == 0) for i in range(500)]
    texts = [
        text_with_insults(rng, rng.randint(10, 150), label * rng.randint(1, 3))
        for label in toxic_labels
    ]
    edge_case_labels = [(500, 1), (501, 0), (502, None), (None, 1), (0, 1), (9999, 1)]
    return make_corpus(spark, with_ids([*texts, *EDGE_CASE_TEXTS])), labels(
        spark, with_ids(toxic_labels) + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.fit(*training)


def scores(spark, model, texts):
    return [
        row.score
        for row in toxicity.score(make_corpus(spark, with_ids(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    sequence_mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = recurrent.forward(
        weights, inputs, sequence_mask, training=True
    )[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            logits = recurrent.forward(weights, inputs, sequence_mask)[0]
            values[index] += 1e-6
            perturbed_logits = recurrent.forward(weights, inputs, sequence_mask)[0]
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(
                (perturbed_logits - logits) @ d_logits / 1e-6, abs=1e-4
            )


def test_generalizes_to_unseen_texts_and_spellings(spark, model):
    rng = random.Random(2)
    actual_scores = scores(
        spark,
        model,
        [text_with_insults(rng, rng.randint(5, 300), 2 * (n % 2)) for n in range(200)],
    )
    assert max(actual_scores[0::2]) < 0.3 <= min(actual_scores[1::2])


def test_detects_toxic_passage_at_any_offset_in_long_text(spark, model):
    rng = random.Random(3)
    words = random_words(rng, 40_000)
    passage = text_with_insults(rng, 6, 2).upper()
    offsets = (0, 47, 63, 24_575, 39_999, 40_000)
    clean_score, *toxic_scores = scores(
        spark,
        model,
        [
            " ".join(words),
            *(
                " ".join([*words[:offset], passage, *words[offset:]])
                for offset in offsets
            ),
        ],
    )
    assert clean_score < 0.3 <= min(toxic_scores)


def test_score_handles_edge_case_rows(spark, model):
    actual_scores = scores(spark, model, EDGE_CASE_TEXTS)
    assert actual_scores[:3] == [0, 0, 0] and all(
        0 < score < 0.3 for score in actual_scores[3:]
    )
    assert tally(toxicity.score(make_corpus(spark, [(None, None)] * 2), model)) == {
        (None, 0.0): 2
    }
    assert toxicity.score(make_corpus(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels_df = training
    model_a, model_b = (
        toxicity.fit(docs.repartition(n), labels_df.repartition(n), 40, 9000)
        for n in (1, 5)
    )
    assert all(
        np.array_equal(model_a.weights[name], model_b.weights[name])
        for name in model_a.weights
    )
    class_sizes_df = (
        toxicity._sample_examples(docs, labels_df, 40, 9000)
        .selectExpr("toxic", "octet_length(text) AS size")
        .groupBy("toxic")
        .sum("size")
    )
    assert [7000 < size <= 9000 for _, size in class_sizes_df.collect()] == [True, True]


@pytest.mark.parametrize(
    ("rows", "rate"), [([], 0.1), ([(0, 0)], 0.05), ([(0, 1)], 0.55)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, rows, rate):
    texts = [random_sentence(random.Random(4), 20), "other words"]
    model = toxicity.fit(make_corpus(spark, with_ids(texts)), labels(spark, rows))
    assert scores(spark, model, texts) == pytest.approx([rate, rate])


def test_held_out_precision_and_recall_on_sample_documents(spark):
    folder = data_folder("sf0.1")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
    )
    confusion_matrix = tally(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
