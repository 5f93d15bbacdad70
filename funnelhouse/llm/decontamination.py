"""Benchmark decontamination: find exact and approximate matches of benchmark items in a corpus.

An item allowed k edits is split into k + 1 pieces; by the pigeonhole principle, any match contains at least one
piece unchanged. The pieces are looked up at every position of every text, and the region around each hit is
verified with the bit-parallel edit distance of Myers (1999). No match within the edit limit is missed.

Texts are tokenised with `split_normalised_words`, so case, punctuation and spacing are ignored, and an edit is
the insertion, deletion or substitution of one word.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import (
    ngram_hashes,
    counts_to_offsets,
    split_normalised_words,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from funnelhouse.llm.frames import (
    ROW_KEY,
    select_with_row_key,
    materialise_with_cleanup,
    text_of,
    row_struct,
)
from funnelhouse.operators.skew import adaptive_join

# Maximum edit distance, as a fraction of an item's word count.
ERROR_RATE = 0.25

# Shorter items must match exactly, because allowing edits would produce false positives.
MIN_EDITED_WORDS = 12

# The benchmark is broadcast in blocks of about this size. Each block requires one scan of the corpus.
BLOCK_BYTES = 16 * 2**20

_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, distance bigint"


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching item (``item_id``, ``text``), with the minimum edit ``distance``.

    Null texts and texts without words never match, on either side. Document text is not shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(F.col("item_id").cast("bigint"), text_of()).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    n_blocks = max(ceil((total_bytes or 0) / block_bytes), 1)
    texts = select_with_row_key(docs, text_of())
    block_matches = []
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        block_matches.append(_scan_for_matches(texts, block.toArrow(), error_rate))
    return reduce(lambda left, right: left.unionByName(right), block_matches)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``closest_item`` and ``distance`` for each input row.

    Ties are broken by the lowest item id; ``closest_item`` and ``distance`` are null for clean documents.
    Null ids and duplicate rows are preserved.
    """
    closest = F.min(F.struct("distance", "item_id"))
    match_stats = (
        find_matches(docs, benchmark, error_rate)
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("n_items"),
            closest["item_id"].alias("item_id"),
            closest["distance"].alias("distance"),
        )
    )
    return adaptive_join(
        select_with_row_key(docs), match_stats, ROW_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.col("item_id").alias("closest_item"),
        "distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark item, preserving all columns."""
    contaminated = find_matches(docs, benchmark, error_rate).select(*ROW_KEY)
    return adaptive_join(
        select_with_row_key(docs, row_struct()), contaminated, ROW_KEY, "left_anti"
    ).select("row.*")


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text``.

    Each column of the edit-distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_bit:
            distance += 1
        elif horizontal_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & full_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
    return min_distance


def _scan_for_matches(
    texts: DataFrame, items: pa.Table, error_rate: float
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        index = PieceIndex(broadcast_items.value["text"].combine_chunks(), error_rate)
        for batch in slice_batches(batches):
            row_indices, item_indices, distances = (
                np.array(list(index.matches(batch["text"])), dtype=np.int64)
                .reshape(-1, 3)
                .T
            )
            matched = (
                batch.select(ROW_KEY)
                .take(row_indices)
                .append_column("item_id", item_ids.take(item_indices))
            )
            yield matched.append_column("distance", pa.array(distances))

    matches = materialise_with_cleanup(
        texts.mapInArrow(search_partition, _MATCHES_SCHEMA), "benchmark-matches"
    )
    broadcast_items.unpersist()
    return matches


class PieceIndex:
    """Index of the pieces in a block of benchmark items, keyed by word n-gram hash."""

    def __init__(self, items: pa.Array, error_rate: float):
        words = split_normalised_words(items)
        self._words = words.hashes()
        self._offsets = words.offsets
        self._sizes = words.counts()
        self._budgets = np.where(
            self._sizes >= MIN_EDITED_WORDS, self._sizes * error_rate, 0
        ).astype(np.int64)

        n_pieces = np.where(self._sizes > 0, self._budgets + 1, 0)
        self._first_piece = counts_to_offsets(n_pieces)
        self._item = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        item_sizes = self._sizes[self._item]
        piece_counts = n_pieces[self._item]
        self._start = piece_indices * item_sizes // piece_counts
        lengths = (piece_indices + 1) * item_sizes // piece_counts - self._start
        self._hashes = np.zeros(len(lengths), dtype=np.uint64)
        self._by_length = {}
        for length in np.unique(lengths).tolist():
            mask = lengths == length
            self._hashes[mask] = ngram_hashes(self._words, length)[
                (self._offsets[self._item] + self._start)[mask]
            ]
            self._by_length[length] = pa.array(self._hashes[mask])

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each item found in a text."""
        words = split_normalised_words(texts)
        hashes = words.hashes()
        positions, hit_starts, hit_stops = self._hits(hashes)
        for item in np.unique(self._item[hit_stops > hit_starts]).tolist():
            pieces = slice(self._first_piece[item], self._first_piece[item + 1])
            n_hits = hit_stops[pieces] - hit_starts[pieces]
            hits = positions[concat_ranges(hit_starts[pieces], n_hits)]
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            min_distances: dict[int, int] = {}
            for row, start, stop in self._regions(
                item, hits, np.repeat(self._start[pieces], n_hits), words.offsets
            ):
                distance = substring_edit_distance(pattern, hashes[start:stop].tolist())
                if distance <= min_distances.get(row, self._budgets[item]):
                    min_distances[row] = distance
            yield from (
                (row, item, distance) for row, distance in min_distances.items()
            )

    def _hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of all piece hits, and each piece's start and stop index into that array."""
        positions, hit_hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for length, piece_hashes in self._by_length.items():
            ngrams = ngram_hashes(hashes, length)
            positions.append(
                np.flatnonzero(
                    pc.is_in(ngrams, piece_hashes).to_numpy(zero_copy_only=False)
                )
            )
            hit_hashes.append(ngrams[positions[-1]])
        hit_hashes = np.concatenate(hit_hashes)
        order = np.argsort(hit_hashes)
        bounds = (
            np.searchsorted(hit_hashes[order], self._hashes, side)
            for side in ("left", "right")
        )
        return np.concatenate(positions)[order], *bounds

    def _regions(
        self, item: int, hits: np.ndarray, piece_starts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return candidate (row, start, stop) regions around the hits, merged so that no word is verified twice."""
        rows = np.searchsorted(offsets, hits, side="right") - 1
        starts = np.maximum(hits - piece_starts - self._budgets[item], offsets[rows])
        stops = np.minimum(
            hits - piece_starts + self._sizes[item] + self._budgets[item],
            offsets[rows + 1],
        )
        order = np.argsort(starts)
        rows = rows[order]
        starts = starts[order]
        stops = np.maximum.accumulate(stops[order])
        is_start = run_start_mask(rows)
        is_start[1:] |= starts[1:] > stops[:-1]
        return zip(
            rows[is_start].tolist(),
            starts[is_start].tolist(),
            stops[np.roll(is_start, -1)].tolist(),
        )
