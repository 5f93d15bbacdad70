"""Exact substring deduplication by relative Lempel-Ziv parsing.

Factorising every document against every reference block would be quadratic, so blocks are keyed by content. The
*anchor* of a window is its minimiser (the short word n-gram with the lowest hash), and a *passage* is a run of
windows that share an anchor. Identical windows have the same anchor, so a passage can only match within its
anchor's block.

1. Count anchors without shuffling any text. Most passages have a unique anchor and need no further processing.
2. Group the remaining passages into blocks. Factorise each greedily against the block's index, then add it to the
   index. A factor at least one window long marks both itself and its source as duplicate spans.
3. Salt the blocks of skewed anchors into several parts. Each part emits its distinct windows to a second pass,
   which keys them by their full text.

Hashes are only used for partitioning. Every match is verified by comparing words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import (
    map_rows,
    ngram_hashes,
    concat_ranges,
    run_start_mask,
    slice_batches,
    split_words,
)
from funnelhouse.llm.frames import (
    ROW_KEY,
    select_with_row_key,
    let,
    materialise_with_cleanup,
    text_of,
)
from funnelhouse.operators.skew import adaptive_join

WINDOW = 35

# Blocks whose passages exceed this many words are split, which bounds each task's share of the block and its index.
BLOCK_WORDS = 40_000

_MAX_PASSAGE_LENGTH = 256
_POSITION_MASK = np.uint64(2**32 - 1)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_PASSAGES_SCHEMA = (
    f"{_KEY_SCHEMA}, anchor bigint, start bigint, n_windows bigint, occurrences bigint"
)
_FACTORS_SCHEMA = f"{_KEY_SCHEMA}, start bigint, end bigint, words string"
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, text string
"""


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs at more than one position in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open
    ranges of word positions, and ``text``, the remaining words joined by spaces. Words are split on ASCII
    whitespace and compared without normalisation. All occurrences are removed, including those within one document
    or across duplicate rows. Null text is treated as empty, and null ids are preserved.
    """
    texts = select_with_row_key(docs, text_of())
    with_candidates = adaptive_join(
        texts, _find_candidate_passages(texts, window, block_words), ROW_KEY, "left"
    )
    first_pass = _factorise_passages(_extract_passages(with_candidates, window), window)

    block_key = F.when(F.isnull("words"), F.xxhash64(*ROW_KEY, "start")).otherwise(
        F.xxhash64("words")
    )
    rekeyed = first_pass.withColumns(
        {"block": block_key, "part": F.lit(0), "is_split": F.lit(False)}
    )
    spans = (
        _factorise_passages(rekeyed, window)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )

    # Both joins reuse the same shuffle of the texts.
    with_spans = adaptive_join(texts, spans.hint("merge"), ROW_KEY, "left")
    return with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class Passage(NamedTuple):
    row_key: tuple
    start: int
    words: tuple[str, ...]


class PassageIndex:
    """An index of the passages seen in one block, mapping each window to its first occurrence."""

    def __init__(self, window: int):
        self.window = window
        self.index: dict[tuple[str, ...], tuple[Passage, int]] = {}

    def factor(self, passage: Passage) -> Iterator[tuple[int, Passage, int, int]]:
        """Index a passage and yield (position, source, source position, length) per match of at least one window."""
        words, pos = passage.words, 0
        while pos + self.window <= len(words):
            source, src_pos = self.index.setdefault(
                words[pos : pos + self.window], (passage, pos)
            )
            length = self.window
            if source is not passage or src_pos != pos:
                max_length = min(len(words) - pos, len(source.words) - src_pos)
                while (
                    length < max_length
                    and words[pos + length] == source.words[src_pos + length]
                ):
                    length += 1
                yield pos, source, src_pos, length
            # Resume at the first window that crosses the end of this match, since it may match another source.
            pos += length - self.window + 1


def _find_candidate_passages(
    texts: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Collect each document's passages whose anchor occurs more than once, with their block's number of parts."""
    passages = materialise_with_cleanup(
        texts.mapInArrow(partial(_find_passages, window=window), _PASSAGES_SCHEMA),
        "passages",
    )
    n_parts = F.ceil(F.sum(F.col("n_windows") + (window - 1)) / block_words).alias(
        "parts"
    )
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"), n_parts)
        .filter("n > 1")
        .drop("n")
    )
    candidates = F.collect_set(F.struct("anchor", "start", "n_windows", "parts")).alias(
        "suspects"
    )
    return materialise_with_cleanup(
        adaptive_join(passages, shared_anchors, ["anchor"])
        .groupBy(*ROW_KEY)
        .agg(candidates),
        "suspect-passages",
    )


def _find_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(window // 3, 1)
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        n_windows = np.maximum(words.counts() - window + 1, 0)
        rows, starts = np.repeat(np.arange(len(batch)), n_windows), concat_ranges(
            words.offsets[:-1], n_windows
        )
        hashes = ngram_hashes(words.hashes(), anchor_words)
        # Pack the position into the low bits so the minimum also gives the argmin, with ties broken leftmost.
        packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        anchor_pos = (
            _sliding_minimum(packed, window - anchor_words + 1)[starts] & _POSITION_MASK
        ).astype(np.int64)
        anchors = hashes[anchor_pos].view(np.int64)
        doc_offsets = starts - words.offsets[rows]

        passage_starts = np.flatnonzero(
            run_start_mask(rows, anchors, doc_offsets // _MAX_PASSAGE_LENGTH)
        )
        is_new_occurrence = run_start_mask(anchor_pos).astype(np.int64)
        columns = {
            "anchor": anchors[passage_starts],
            "start": doc_offsets[passage_starts],
            "n_windows": np.diff(passage_starts, append=len(starts)),
            "occurrences": np.add.reduceat(is_new_occurrence, passage_starts),
        }
        yield pa.record_batch(
            {name: batch[name].take(rows[passage_starts]) for name in ROW_KEY} | columns
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_passages(with_candidates: DataFrame, window: int) -> DataFrame:
    def build_passage(words: Column, candidate: Column) -> Column:
        passage_words = F.slice(
            words,
            candidate["start"].cast("int") + 1,
            candidate["n_windows"].cast("int") + (window - 1),
        )
        return F.struct(
            candidate["anchor"].alias("block"),
            F.pmod(F.xxhash64(*ROW_KEY, candidate["start"]), candidate["parts"]).alias(
                "part"
            ),
            (candidate["parts"] > 1).alias("is_split"),
            candidate["start"].alias("start"),
            (candidate["start"] + candidate["n_windows"] + (window - 1)).alias("end"),
            F.array_join(passage_words, " ").alias("words"),
        )

    all_words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    passages = let(
        all_words,
        lambda words: F.transform(
            "suspects", lambda candidate: build_passage(words, candidate)
        ),
    )
    return with_candidates.select(
        *ROW_KEY, F.inline(F.when(F.col("suspects").isNotNull(), passages))
    )


def _factorise_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return duplicate spans, plus the distinct windows of split blocks that need a second pass.

    Spans have null ``words`` and go through a later pass unchanged.
    """

    def factorise_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, is_split), block in groupby(rows, key=lambda row: row[:3]):
            reference = PassageIndex(window)
            source_spans = set()
            for row in block:
                row_key, (start, _, words) = row[3:5], row[5:]
                if words is None:
                    yield row[3:]
                    continue
                for pos, source, src_pos, length in reference.factor(
                    Passage(row_key, start, tuple(words.split(" ")))
                ):
                    yield *row_key, start + pos, start + pos + length, None
                    source_spans.add(
                        (
                            *source.row_key,
                            source.start + src_pos,
                            source.start + src_pos + length,
                            None,
                        )
                    )
            yield from source_spans
            if is_split:
                for words, (source, src_pos) in reference.index.items():
                    yield *source.row_key, source.start + src_pos, source.start + src_pos + window, " ".join(
                        words
                    )

    sorted_df = passages.repartition("block", "part").sortWithinPartitions(
        "block", "part"
    )
    return map_rows(
        sorted_df.select(
            "block", "part", "is_split", *ROW_KEY, "start", "end", "words"
        ),
        factorise_blocks,
        _FACTORS_SCHEMA,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def remove_from_text(text: bytes, spans: list[list[int]] | None) -> tuple:
        words = text.split()
        remaining_words = []
        merged_spans = []
        pos = 0
        for start, end in sorted(spans or []):
            remaining_words += words[pos:start]
            if merged_spans and start <= pos:
                start = merged_spans.pop()[0]
            pos = max(pos, end)
            merged_spans.append((start, pos))
        remaining_words += words[pos:]
        return (
            len(words),
            len(words) - len(remaining_words),
            merged_spans,
            b" ".join(remaining_words),
        )

    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        n_words, n_removed, spans, deduped = zip(
            *map(remove_from_text, texts, batch["spans"].to_pylist())
        )
        columns = [
            batch["doc_id"],
            n_words,
            n_removed,
            pa.array(spans, _SPANS_TYPE),
            pa.array(deduped, pa.string()),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "n_words", "n_removed", "spans", "text"]
        )
