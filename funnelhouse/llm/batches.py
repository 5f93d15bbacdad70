"""Batching, tokenisation and hashing helpers for operators that process Arrow string arrays on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time, regardless of Spark's batch size. A larger document gets its own slice.
SLICE_BYTES = 2 * 2**20

_OUTPUT_BATCH_ROWS = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def make_text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF for non-null texts. ``transform_factory`` builds the per-slice transform once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or transform_factory()
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield transform(texts[row_slice])

    return F.arrow_udf(apply, return_type)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, in order. Output rows should be small.

    The last input column must be a string; its byte length determines how many rows are converted at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    text_column = rows.columns[-1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = slice_batches(batches, text_column)
        input_rows = (
            row
            for batch in sliced_batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        output_rows = iter(transform(input_rows))
        while chunk := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective multiply-xorshift bit mixer to 64-bit hashes."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. The last ``n - 1`` positions hash truncated n-grams."""
    combined = mix_hashes(hashes)
    for step in range(1, min(n, len(hashes))):
        combined[:-step] = mix_hashes(combined[:-step] + hashes[step:])
    return combined


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, without normalisation."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def split_normalised_words(texts: pa.Array) -> WordBatch:
    """Split texts into lower-case alphanumeric words. In scripts written without spaces, each character is a word."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " "
    )
    return split_words(
        pc.replace_substring_regex(
            normalised, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )
