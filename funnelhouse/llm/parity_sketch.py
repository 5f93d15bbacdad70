"""Parity sketches of shingle sets, with pigeonhole bucketing that guarantees similar texts share a bucket.

Each shingle's hash is XORed into one block of its text's sketch. Shingles shared by two texts cancel out, so the
Hamming distance between their sketches is at most the size of their symmetric difference. If similar sets differ in
at most d blocks, their first d + 1 blocks under any global ordering must overlap (prefix filtering). Blocks are
ordered rarest first, which keeps boilerplate out of the buckets. Only sketches of equal length are comparable, so
set sizes are grouped into power-of-two bands, and each pair is compared in the band of its smaller set.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.batches import (
    mix_hashes,
    ngram_hashes,
    run_start_mask,
    slice_batches,
    split_words,
)
from funnelhouse.llm.frames import ROW_KEY, materialise_with_cleanup
from funnelhouse.operators.skew import adaptive_join

# The low bits of a block key encode its band.
_N_BANDS = 64
_MIN_BLOCKS = 64

_SCREENED_SCHEMA = """
    doc_id bigint, text_hash bigint, node binary, n_shingles bigint, text string,
    sketches array<struct<band: bigint, slack: bigint, blocks: array<bigint>>>
"""
_SKETCH_TYPE = pa.struct(
    {"band": pa.int64(), "slack": pa.int64(), "blocks": pa.list_(pa.int64())}
)


class Similarity(NamedTuple):
    """A minimum Jaccard similarity, in ``percent``, between sets of shingles of ``shingle_words`` consecutive words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle, and
    a text without words has none. Results are exact for any threshold, but buckets grow large below about 70.
    """

    shingle_words: int = 5
    percent: int = 80

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def jaccard(self, left: set, right: set) -> float | None:
        """Return the Jaccard similarity of two sets, or None if they are disjoint or below the threshold."""
        n_shared = len(left & right)
        n_union = len(left) + len(right) - n_shared
        return (
            n_shared / n_union
            if n_shared and 100 * n_shared >= self.percent * n_union
            else None
        )

    def slack(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each band in which a set of ``size`` can match a similar set, with its `slack` in that band."""
        max_band = size.bit_length()
        min_band = (-(-size * self.percent // 100)).bit_length()
        for band in range(max(min_band, 1), max_band + 1):
            yield band, self.slack(
                size + (100 * size // self.percent if band == max_band else 2**band - 1)
            )

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        hashes = ngram_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0),
            self.shingle_words,
        )
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        for start, count in zip(
            starts, np.maximum(words.counts() - padding, words.counts() > 0)
        ):
            sorted_hashes = np.sort(hashes[start : start + count])
            yield sorted_hashes[run_start_mask(sorted_hashes)]


def bit_sketch(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a packed sketch with one-bit blocks. With several bits per shingle, its distance bound is nearly exact."""
    return np.packbits(
        np.bincount((hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_bits) & 1
    )


def screen_candidates(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return all rows and their candidate buckets, given rows with a row key, a ``text`` and its digest ``node``.

    Rows gain ``n_shingles`` and retain their text only if they may be similar to another row. Buckets are rows of
    ``node`` and ``block`` such that any two similar nodes share a block, with few false positives. ``pivot`` identifies
    a bucket's most representative node: the one whose rarest blocks have the highest frequency.
    """
    block_counts = materialise_with_cleanup(
        _count_blocks(texts, similarity), "block-counts"
    )
    unique_ids = texts.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    unique_counts = (
        block_counts.filter("block IS NULL")
        .join(unique_ids, "doc_id")
        .groupBy("doc_id")
    )
    unique_counts = unique_counts.agg(
        F.collect_list(F.array("band", "n")).alias("unique_blocks")
    )
    screened = adaptive_join(texts, unique_counts, ["doc_id"], "left").mapInArrow(
        partial(_screen_batches, similarity), _SCREENED_SCHEMA
    )
    screened = materialise_with_cleanup(screened, "screened-texts")
    return screened.drop("sketches"), materialise_with_cleanup(
        _shared_buckets(screened, block_counts), "buckets"
    )


def _block_keys(
    hashes: np.ndarray, band: int, slack: int, similarity: Similarity
) -> np.ndarray:
    # Use 1.5 times the blocks that the pigeonhole principle requires, so that frequent blocks can be skipped.
    n_blocks = max(
        3 * 2**band * (100 - similarity.percent) // (2 * similarity.percent),
        _MIN_BLOCKS,
    )
    blocks = (hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
    block_starts = np.flatnonzero(run_start_mask(blocks))
    keys = mix_hashes(
        np.bitwise_xor.reduceat(hashes, block_starts) + blocks[block_starts]
    )
    if 0 < len(keys) <= slack:
        # A similar set may share no non-empty block. It then also takes this branch, so both get this sentinel key.
        keys = np.append(keys, np.uint64(0))
    return (keys * np.uint64(_N_BANDS) + np.uint64(band)).view(np.int64)


def _count_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count each repeated ``block``, and unique blocks per ``doc_id`` and ``band``. This is the only large shuffle."""

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, keys = [], []
            for row_index, hashes in enumerate(
                similarity.shingle_hashes(batch["text"])
            ):
                for band, slack in similarity.bands(len(hashes)):
                    row_indices.append(row_index)
                    keys.append(_block_keys(hashes, band, slack, similarity))
            if row_indices:
                doc_ids = batch["doc_id"].take(
                    np.repeat(row_indices, [len(sketch_keys) for sketch_keys in keys])
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "block": np.concatenate(keys)}
                )

    block_counts = (
        texts.select("doc_id", "text")
        .mapInArrow(generate_blocks, "doc_id bigint, block bigint")
        .groupBy("block")
    )
    block_counts = block_counts.agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    is_unique = F.col("n") == 1
    grouped_counts = block_counts.groupBy(
        F.when(~is_unique, F.col("block")).alias("block"),
        F.when(is_unique, F.col("doc_id")).alias("doc_id"),
        F.pmod("block", F.lit(_N_BANDS)).alias("band"),
    )
    return grouped_counts.agg(F.sum("n").alias("n"))


def _screen_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune sketches with more unique blocks than slack, which cannot match, and recompute the few that remain."""

    def build_candidate_sketches(
        hashes: np.ndarray, unique_blocks: list | None
    ) -> list[tuple]:
        unique_counts = dict(unique_blocks or [])
        bands = similarity.bands(len(hashes))
        candidate_bands = [
            (band, slack)
            for band, slack in bands
            if unique_counts.get(band, 0) <= slack
        ]
        return [
            (band, slack, _block_keys(hashes, band, slack, similarity))
            for band, slack in candidate_bands
        ]

    for batch in slice_batches(batches):
        shingle_hashes = list(similarity.shingle_hashes(batch["text"]))
        sketches = list(
            map(
                build_candidate_sketches,
                shingle_hashes,
                batch["unique_blocks"].to_pylist(),
            )
        )
        derived_columns = {
            "n_shingles": [len(hashes) for hashes in shingle_hashes],
            "text": batch["text"].take(
                np.ma.array(
                    np.arange(len(batch)),
                    mask=[not row_sketches for row_sketches in sketches],
                )
            ),
            "sketches": pa.array(sketches, pa.list_(_SKETCH_TYPE)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*ROW_KEY, "node")} | derived_columns
        )


def _shared_buckets(screened: DataFrame, block_counts: DataFrame) -> DataFrame:
    candidates = screened.select("node", F.inline("sketches")).groupBy(
        "node", "band", "slack"
    )
    candidates = candidates.agg(
        F.count("*").alias("copies"), F.first("blocks").alias("blocks")
    )

    blocks = candidates.withColumn("block", F.explode("blocks")).drop("blocks")
    blocks = adaptive_join(
        blocks,
        block_counts.filter("block IS NOT NULL").select("block", "n"),
        ["block"],
        "left",
    )
    sketch_window = Window.partitionBy("node", "band")
    rarest_blocks = blocks.withColumn(
        "rank", F.row_number().over(sketch_window.orderBy("n", "block"))
    ).filter("rank <= slack + 1")
    pivot_sort_key = F.struct(
        F.max(F.struct("n", "block")).over(sketch_window).alias("reach"), "node"
    ).alias("standing")
    postings = materialise_with_cleanup(
        rarest_blocks.filter("n > copies").select("node", "block", pivot_sort_key),
        "postings",
    )

    pivots = postings.groupBy("block").agg(
        F.max("standing").alias("pivot"), F.count("*").alias("members")
    )
    return adaptive_join(postings, pivots.filter("members > 1"), ["block"]).select(
        "node", "block", "pivot"
    )
