"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so the model generalises
to inflections and unseen spellings. The network scores overlapping windows that cover the whole text, and a
document takes its maximum window score, so one abusive passage is not diluted by a long text. Labels are
document-level, so training backpropagates through each example's highest-scoring window.

Spark draws a bounded sample and selects the vocabulary, the network is trained in NumPy, and scoring is a single scan.
"""

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm import recurrent
from funnelhouse.llm.batches import (
    WordBatch,
    ngram_hashes,
    counts_to_offsets,
    split_normalised_words,
    concat_ranges,
    slice_batches,
    make_text_udf,
)
from funnelhouse.llm.frames import doc_id, materialise_with_cleanup, text_of

WINDOW_WORDS = 64
STRIDE_WORDS = 48

# Per-class limits on the training sample.
MAX_EXAMPLES = 3000
MAX_EXAMPLE_BYTES = 16 * 2**20

_NGRAM_SIZES = (3, 4, 5, 6)
_EMBEDDING, _HIDDEN = 8, 12
_STEPS = 160
_BATCH_PER_CLASS = 12
_LEARNING_RATE = 0.02
_WINDOW_BATCH_SIZE = 512

# The vocabulary holds the words and n-grams most associated with toxicity (by G-test), plus common words for context.
_TELLING_FEATURES = 4096
_LEAST_EVIDENCE = 15.0
_COMMON_WORDS = 128


class ToxicityModel(NamedTuple):
    """Sorted word and n-gram vocabulary hashes, network weights, and the prior log odds of toxicity over all labels."""

    words: np.ndarray
    grams: np.ndarray
    weights: recurrent.Weights
    prior_logit: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the full texts of a sample of labelled documents.

    The sample has at most ``max_examples`` documents and ``max_bytes`` of text per class. Sampling is hash-based, so
    the same rows give the same model. Null labels, null ids and texts without words are dropped; a text with both
    labels is treated as toxic. If either class has no examples, every text with words scores the smoothed base rate.
    """
    labels = labels.select(doc_id(), F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_clean, n_toxic = labels.agg(
        F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
    ).first()
    sample = _sample_examples(docs, labels, max_examples, max_bytes)
    examples = sample.toArrow().sort_by("text")
    texts = examples["text"].combine_chunks()
    targets = examples["toxic"].to_numpy()

    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(rng, 2 * _EMBEDDING, _HIDDEN)
    vocabulary = (
        _build_vocabulary(sample, len(targets) - int(targets.sum()), int(targets.sum()))
        .toArrow()
        .sort_by("feature")
    )
    hashes = {}
    for kind in ("words", "grams"):
        features = vocabulary.filter(pc.field("kind") == kind)
        hashes[kind] = features["feature"].to_numpy()
        weights[kind] = rng.normal(0, 0.01, (len(features), _EMBEDDING)).astype(
            np.float32
        )
        weights[kind][:, 0] = 0.1 * features["log_ratio"].to_numpy()
    model = ToxicityModel(
        hashes["words"],
        hashes["grams"],
        weights,
        log((n_toxic + 0.1) / (n_clean + 0.9)),
    )
    if 0 < targets.sum() < len(targets):
        _train(model, texts, targets, rng)
    else:
        weights["output"][:] = 0
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each input row.

    A null text or one without letters or digits scores 0. Null ids and duplicate rows are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        windows = _WindowBatch(model, texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.rows, windows.logits())
        return pa.array(recurrent.sigmoid(max_logits + model.prior_logit))

    return docs.select(
        doc_id(), make_text_udf(lambda: score_batch, "double")(text_of()).alias("score")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    sample_key = F.xxhash64("doc_id")
    matched_labels = labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    clean, toxic = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_examples)
        for label in (0, 1)
    )
    sample = docs.select(doc_id(), text_of()).join(
        F.broadcast(clean.unionByName(toxic)), "doc_id"
    )
    sample = (
        sample.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("text_hash", F.xxhash64("text"))
    )
    sample = materialise_with_cleanup(sample, "toxicity-sample").filter(
        F.col("text").rlike(r"[\p{L}\p{N}]")
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    sizes = sample.select(
        "toxic", "text_hash", F.octet_length("text").alias("bytes")
    ).filter(F.col("bytes") <= max_bytes)
    within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    return sample.join(F.broadcast(within_budget), "text_hash", "left_semi").select(
        "text", "toxic"
    )


def _extract_features(words: WordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return word and n-gram feature hashes, each with the index of the distinct word it came from."""
    joined_words = " ".join(["", *words.vocabulary.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    # A word's n-grams may include the space on either side as a word boundary marker.
    widths = pc.utf8_length(words.vocabulary).to_numpy() + 1
    word_ids = np.repeat(np.arange(len(widths), dtype=np.int32), widths)
    remaining_chars = (
        counts_to_offsets(widths)[1:][word_ids] + 1 - np.arange(len(word_ids))
    )
    starts_by_size = {
        size: np.flatnonzero(remaining_chars >= size) for size in _NGRAM_SIZES
    }
    ngrams = np.concatenate(
        [
            ngram_hashes(code_points, size)[starts]
            for size, starts in starts_by_size.items()
        ]
    )
    return {
        "words": (words.vocabulary_hashes().view(np.int64), np.arange(len(widths))),
        "grams": (
            ngrams.view(np.int64),
            np.concatenate([word_ids[starts] for starts in starts_by_size.values()]),
        ),
    }


def _build_vocabulary(sample: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_normalised_words(batch["text"])
            for kind, (hashes, word_ids) in _extract_features(words).items():
                encoded = pa.array(
                    hashes[np.argsort(word_ids, kind="stable")]
                ).dictionary_encode()
                codes = encoded.indices.to_numpy()
                features_per_word = np.bincount(
                    word_ids, minlength=len(words.vocabulary)
                )
                offsets = counts_to_offsets(features_per_word)
                counts = np.zeros((2, len(encoded.dictionary)), np.int64)
                for label, start, stop in zip(
                    batch["toxic"].to_pylist(), words.offsets, words.offsets[1:]
                ):
                    doc_word_ids = np.unique(words.codes[start:stop])
                    counts[
                        label,
                        codes[
                            concat_ranges(
                                offsets[doc_word_ids], features_per_word[doc_word_ids]
                            )
                        ],
                    ] += 1
                columns = [
                    pa.repeat(kind, counts.shape[1]),
                    encoded.dictionary,
                    *counts,
                ]
                yield pa.record_batch(
                    columns, names=["kind", "feature", "clean", "toxic"]
                )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    counts = sample.mapInArrow(
        count_documents, "kind string, feature bigint, clean bigint, toxic bigint"
    )
    counts = counts.groupBy("kind", "feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    doc_frequency = (clean + toxic) / max(n_clean + n_toxic, 1)
    g_statistic = sum(
        g_test_term(count, size * doc_frequency)
        + g_test_term(size - count, size * (1 - doc_frequency))
        for count, size in ((clean, n_clean), (toxic, n_toxic))
    )
    log_ratio = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log(
        (clean + 0.5) / (n_clean + 1)
    )
    toxic_features = counts.filter(
        (g_statistic >= _LEAST_EVIDENCE) & (log_ratio > 0)
    ).orderBy(g_statistic.desc(), "feature")
    common_words = counts.filter("kind = 'words'").orderBy(
        doc_frequency.desc(), "feature"
    )
    selected = (
        toxic_features.limit(_TELLING_FEATURES)
        .unionByName(common_words.limit(_COMMON_WORDS))
        .distinct()
    )
    return selected.select("kind", "feature", log_ratio.alias("log_ratio"))


def _train(
    model: ToxicityModel, texts: pa.Array, targets: np.ndarray, rng: np.random.Generator
) -> None:
    """Train in place on class-balanced batches. The network learns a likelihood ratio; scoring adds the prior."""
    optimiser = recurrent.Adam(model.weights)
    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
    for step in range(_STEPS):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_PER_CLASS) for indices in class_indices]
        )
        windows = _WindowBatch(model, texts.take(batch))
        by_logit = np.lexsort((-windows.logits(), windows.rows))
        rows, first_indices = np.unique(windows.rows[by_logit], return_index=True)
        optimiser.step(
            windows.gradients(by_logit[first_indices], targets[batch[rows]]),
            _LEARNING_RATE * (1 - step / _STEPS),
        )


class _WindowBatch:
    """Sliding windows over a batch of texts, with each distinct word's input vector under the current weights."""

    def __init__(self, model: ToxicityModel, texts: pa.Array):
        self._weights = model.weights
        self._words = split_normalised_words(texts)
        # The extra last row is a zero vector that pads texts shorter than a window.
        self._vectors = np.zeros(
            (len(self._words.vocabulary) + 1, 2, _EMBEDDING), np.float32
        )
        self._known = {}
        for kind_index, (kind, (hashes, word_ids)) in enumerate(
            _extract_features(self._words).items()
        ):
            feature_ids = (
                pc.index_in(hashes, pa.array(getattr(model, kind)))
                .fill_null(-1)
                .to_numpy()
            )
            word_ids, feature_ids = self._known[kind] = (
                word_ids[feature_ids >= 0],
                feature_ids[feature_ids >= 0],
            )
            np.add.at(
                self._vectors[:, kind_index], word_ids, model.weights[kind][feature_ids]
            )
        np.tanh(self._vectors, out=self._vectors)

        counts = self._words.counts()
        last_start = np.maximum(counts - WINDOW_WORDS, 0)
        n_windows = np.where(counts > 0, -(-last_start // STRIDE_WORDS) + 1, 0)
        self.rows = np.repeat(np.arange(len(texts)), n_windows)
        relative_starts = np.minimum(
            concat_ranges(np.zeros_like(counts), n_windows) * STRIDE_WORDS,
            last_start[self.rows],
        )
        self._starts = self._words.offsets[self.rows] + relative_starts

    def logits(self) -> np.ndarray:
        logits = np.empty(len(self.rows))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch], _ = self._forward(self._codes(batch), training=False)
        return logits

    def gradients(
        self, window_ids: np.ndarray, targets: np.ndarray
    ) -> recurrent.Weights:
        """Return the gradients of the mean logistic loss over the selected windows."""
        codes = self._codes(window_ids)
        logits, backward = self._forward(codes, training=True)
        gradients, d_inputs = backward(
            ((recurrent.sigmoid(logits) - targets) / len(targets)).astype(np.float32)
        )
        d_sums = np.zeros_like(self._vectors)
        np.add.at(d_sums, codes, d_inputs.reshape(*codes.shape, 2, _EMBEDDING))
        d_sums *= 1 - self._vectors**2
        for kind_index, (kind, (word_ids, feature_ids)) in enumerate(
            self._known.items()
        ):
            gradients[kind] = np.zeros_like(self._weights[kind])
            np.add.at(gradients[kind], feature_ids, d_sums[word_ids, kind_index])
        return gradients

    def _codes(self, window_ids: np.ndarray | slice) -> np.ndarray:
        positions = self._starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < self._words.offsets[self.rows[window_ids] + 1]
        return np.where(in_bounds, self._words.codes.take(positions, mode="clip"), -1)

    def _forward(
        self, codes: np.ndarray, training: bool
    ) -> tuple[np.ndarray, recurrent.Backward]:
        inputs = self._vectors.reshape(-1, 2 * _EMBEDDING).take(codes, axis=0)
        return recurrent.forward(self._weights, inputs, codes >= 0, training)
