"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
text on its own yields the same two tokens. Each prefix of a text therefore has one possible last token: the piece
that ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton lists the
pieces that end at each position, a single pass fills the table, and the ids are recovered by backtracking. Running
time is linear in the text length. The `sentencepiece` package is only used to load the model file.
"""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from funnelhouse.llm.batches import (
    SLICE_BYTES,
    counts_to_offsets,
    slice_by_size,
    make_text_udf,
)
from funnelhouse.llm.frames import doc_id, text_of

# Per-task size limit for each of the word and token pair caches. A cache is cleared once it exceeds the limit.
CACHE_ENTRIES = 500_000

_MAX_CACHED_WORD_LENGTH = 64
_NO_TOKEN = -1
_PROBE_TEXT = "  Ｔhe ﬁrst   tokenizers, 1234 <s>\n\tnaïve \U0001fae0 "
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel(NamedTuple):
    """A model's vocabulary. The word boundary marker in each piece is replaced with a space."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int


def load_model(path: str) -> PieceModel:
    """Load a model file. It must be a BPE model with byte fallback and no input normalisation."""
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel({}, {}, [], [], processor.bos_id(), processor.eos_id())
    for token in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token).replace("▁", " ")
        if processor.is_byte(token):
            model.byte_ids.append(token)
            model.surfaces.append(bytes.fromhex(piece[3:-1]))
        elif processor.is_control(token) or processor.is_unknown(token):
            model.surfaces.append(processor.decode([token]).encode())
        else:
            model.ids[piece], model.scores[piece] = token, processor.get_score(token)
            model.surfaces.append(piece.encode())
    if (
        len(model.byte_ids) != 256
        or any(" " in piece.lstrip(" ") for piece in model.ids)
        or Encoder(model).encode(pa.array([_PROBE_TEXT]))[0].as_py()
        != processor.encode(_PROBE_TEXT, add_bos=True, add_eos=True)
    ):
        raise ValueError(
            f"{path} is not a merge-type model with byte fallback and without normalisation"
        )
    return model


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text, wrapped in BOS and EOS ids, for each input row.

    A null or empty text yields only those two ids. Null ids and duplicate rows pass through. No shuffle is required.
    """
    return docs.select(
        doc_id(),
        make_text_udf(lambda: Encoder(model).encode, "array<int>")(text_of()).alias(
            "ids"
        ),
    )


def encoded_length(text: Column, model: PieceModel) -> Column:
    """Return the number of ids that `encode` produces for a non-null text."""
    return make_text_udf(lambda: Encoder(model).count, "bigint")(text)


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an id array. Control ids are skipped, invalid bytes become U+FFFD, and null yields an empty string."""
    decoder = Decoder(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return F.arrow_udf(decode, "string")(ids)


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return the output of `encode` plus the decoded ``text`` and the ids ``packed`` for a training file.

    Ids are packed as little-endian unsigned 32-bit integers. All three steps run in one Python process per task.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            tokens, offsets = _flatten_lists(ids)
            packed = pa.array(
                [
                    tokens[start:stop].astype("<u4").tobytes()
                    for start, stop in pairwise(offsets)
                ]
            )
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids), packed], ["ids", "text", "packed"]
            )

        return round_trip_batch

    round_trip_udf = make_text_udf(
        make_batch_fn, "struct<ids: array<int>, text: string, packed: binary>"
    )
    return docs.select(doc_id(), round_trip_udf(text_of()).alias("trip")).select(
        "doc_id", "trip.*"
    )


class Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        word_start_ids = [
            token for piece, token in model.ids.items() if piece.startswith(" ")
        ]
        self._is_marked = np.isin(np.arange(len(model.surfaces)), word_start_ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        row_slices = slice_by_size(
            np.diff(_flatten_lists(id_lists)[1]), SLICE_BYTES // 4
        )
        return pa.array(
            (text for rows in row_slices for text in self._texts(id_lists[rows])),
            pa.string(),
            size=len(id_lists),
        )

    def _texts(self, id_lists: pa.Array) -> Iterator[str]:
        tokens, offsets = _flatten_lists(id_lists)
        data, byte_offsets = _bytes_and_offsets(self._surfaces.take(tokens))
        control_offsets = byte_offsets[1:][np.diff(byte_offsets) == 0]
        for start, stop in pairwise(byte_offsets[offsets]):
            # Skip the first piece's leading space, a dummy prefix added by the encoder.
            start += (
                start < stop
                and self._is_marked[
                    tokens[np.searchsorted(byte_offsets, start, side="right") - 1]
                ]
            )
            # Split at control ids so that bytes on either side are not decoded as one character.
            boundaries = [
                start,
                *control_offsets[
                    np.searchsorted(control_offsets, start) : np.searchsorted(
                        control_offsets, stop
                    )
                ],
                stop,
            ]
            yield "".join(
                _decode_utf8_lossy(data[lo:hi].tobytes())
                for lo, hi in pairwise(boundaries)
            )


class Encoder:
    """A per-task encoder with its own automaton and caches. Pieces never span words, so words are encoded separately."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._pieces = {token: piece for piece, token in model.ids.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, token in model.ids.items():
            self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = _pretokenise(texts)
        tokens, token_offsets = _flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        boundaries = token_offsets[offsets]
        special_tokens = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        all_tokens = np.insert(tokens, np.repeat(boundaries, 2)[1:-1], special_tokens)
        return pa.ListArray.from_arrays(
            pa.array(boundaries + 2 * np.arange(len(boundaries)), pa.int32()),
            all_tokens,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        words, offsets = _pretokenise(texts)
        lengths = (
            self._encode_words(words.dictionary).value_lengths().take(words.indices)
        )
        return pa.array(np.diff(counts_to_offsets(lengths.to_numpy())[offsets]) + 2)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        for cache in (self._words, self._pairs):
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
        get_cached = self._words.get
        encoded = [
            get_cached(word) or self._encode_word(word)
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        last_tokens = self._last_tokens(word)
        reversed_tokens, end = [], len(word) - 1
        while end >= 0:
            token = last_tokens[end]
            if token == _NO_TOKEN:
                reversed_tokens.extend(
                    self._model.byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                reversed_tokens.append(token)
                end -= len(self._pieces[token])
        tokens = tuple(reversed_tokens[::-1])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._words[word] = tokens
        return tokens

    def _last_tokens(self, word: str) -> list[int]:
        """Return the last token of the prefix ending at each character, or `_NO_TOKEN` for an unknown character.

        The sentinel entry at index -1 represents the empty prefix.
        """
        last_tokens = [_NO_TOKEN] * (len(word) + 1)
        pair_cache = self._pairs
        vocab_size = len(self._model.surfaces)
        resolved_end = -1
        for end, (token, length) in self._automaton.iter(word):
            if end > resolved_end:
                prev_token = last_tokens[end - length]
                is_compatible = pair_cache.get(prev_token * vocab_size + token)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_token * vocab_size + token] = (
                        self._compatible(prev_token, token)
                    )
                if is_compatible:
                    last_tokens[end], resolved_end = token, end
        return last_tokens

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in order and check that no merge across their boundary takes priority."""
        right_steps = self._history(right)
        if right_steps[-1][0] != self._pieces[right]:
            return False
        if left == _NO_TOKEN:
            return True
        left_steps = self._history(left)
        left_index = 0
        right_index = 0
        while True:
            _, tail, left_score = left_steps[left_index]
            head, _, right_score = right_steps[right_index]
            boundary_score = self._model.scores.get(tail + head, -inf)
            # When scores tie, the leftmost merge is applied first.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return the merge steps that build a piece from its characters, as (first part, last part, next merge score)."""
        if token not in self._histories:
            parts, steps = list(self._pieces[token]), []
            while True:
                scores = [
                    self._model.scores.get(left + right, -inf)
                    for left, right in pairwise(parts)
                ]
                best_score = max(scores, default=-inf)
                steps.append((parts[0], parts[-1], best_score))
                if best_score == -inf:
                    break
                merge_index = scores.index(best_score)
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._histories[token] = steps
        return self._histories[token]


def _pretokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix non-empty texts with a space, then return all words with their leading spaces and per-text offsets."""
    normalised = pc.replace_substring(texts.cast(pa.large_string()), "▁", " ")
    prefixed = pc.if_else(
        pc.equal(normalised, ""),
        normalised,
        pc.binary_replace_slice(normalised, 0, 0, " "),
    )
    data, text_offsets = _bytes_and_offsets(prefixed)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a large string or binary array, which must not be a slice of another."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
