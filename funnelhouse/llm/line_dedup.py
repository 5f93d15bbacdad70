"""Removal of repeated runs of lines, cut by content-defined chunking.

A rolling hash runs over the hashes of a text's lines, and a chunk ends wherever that hash is lower than its
neighbours (local-extremum chunking: Bjørner, Blass and Gurevich, 2010). A boundary depends only on the few lines
around it, so a shared passage is cut alike wherever it stands. Hashes only nominate chunks: what is removed is
decided by grouping the nominated chunks by their bytes. Everything is a built-in function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.frames import (
    ROW_KEY,
    select_with_row_key,
    let,
    materialise_with_cleanup,
    row_struct,
)
from funnelhouse.operators.skew import adaptive_join

# A boundary beats this many lines on either side. Chunks have more lines than that, and 2 * RADIUS + 1 on average.
RADIUS = 1

# A blank line belongs to the line before it, so double spacing does not thin out the chunks.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def dedup_lines(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per input row: ``doc_id``, the ``text`` that is left, ``n_chunks`` and ``n_removed_chunks``.

    Of the chunks that hold two or more non-blank lines and the same bytes, only the first in the corpus stays: that
    of the lowest id, null last, and the earliest within a document. Rows equal in id and text are one document and
    get the same result. Null and empty texts are returned as they are, and so is any text that loses nothing.
    """
    rewritten = _dedup_chunks(docs.select("doc_id", "text"), radius)
    return rewritten.select("doc_id", "text", "n_chunks", "n_removed_chunks")


def remove_duplicate_chunks(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``docs`` with the texts that `dedup_lines` leaves. Documents that consist of repeated chunks alone are gone."""
    rewritten = _dedup_chunks(docs, radius)
    remaining = rewritten.filter(
        (F.col("n_removed_chunks") == 0)
        | (F.col("n_removed_chunks") < F.col("n_chunks"))
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def split_chunks(text: Column, radius: int = RADIUS) -> Column:
    """The chunks of a text, which give it back when joined by line breaks."""

    def cut(lines: Column, hashes: Column) -> Column:
        n_lines = F.size(lines)

        def rolling(end: Column) -> Column:
            """A cyclic-polynomial hash of the two lines before ``end``."""
            older = hashes[end - 2]
            return (
                F.shiftleft(older, 1)
                .bitwiseOR(F.shiftrightunsigned(older, 63))
                .bitwiseXOR(hashes[end - 1])
            )

        def is_boundary(end: Column) -> Column:
            around = F.sequence(F.greatest(end - radius, F.lit(2)), end + radius)
            is_lowest = F.forall(
                around, lambda other: (other == end) | (rolling(end) < rolling(other))
            )
            is_edge = (end == 0) | (end == n_lines)
            return F.when(
                (end > radius) & (end < n_lines - radius), is_lowest
            ).otherwise(is_edge)

        def between(ends: Column) -> Column:
            return F.transform(
                F.slice(ends, 2, F.size(ends) - 1),
                lambda end, index: F.array_join(
                    F.slice(lines, ends[index] + 1, end - ends[index]), "\n"
                ),
            )

        return let(F.filter(F.sequence(F.lit(0), n_lines), is_boundary), between)

    def hash_and_cut(lines: Column) -> Column:
        return let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: cut(lines, hashes),
        )

    return let(F.split(text, _LINE_BREAK_PATTERN), hash_and_cut)


def _dedup_chunks(docs: DataFrame, radius: int) -> DataFrame:
    nominated = materialise_with_cleanup(
        _find_candidate_chunks(
            select_with_row_key(docs, "text"), split_chunks(F.col("text"), radius)
        ),
        "nominated-chunks",
    )
    # A lambda needs its row whole. So comparing and rewriting ask for the same columns, and share one shuffle.
    rows = select_with_row_key(docs, row_struct())
    chunks = let(F.col("row"), lambda row: split_chunks(row["text"], radius))
    with_nominated = adaptive_join(rows, nominated, ROW_KEY, "left")
    judged = adaptive_join(
        with_nominated, _first_occurrences(with_nominated, chunks), ROW_KEY, "left"
    )

    def or_empty(indices: str) -> Column:
        return F.coalesce(indices, F.array().cast("array<int>"))

    def rewrite(own: Column) -> Column:
        removed = F.array_except(or_empty("nominated"), or_empty("firsts"))
        kept = F.array_except(F.sequence(F.lit(0), F.array_size(own) - 1), removed)
        return F.struct(
            F.array_join(F.transform(kept, lambda index: own[index]), "\n").alias(
                "text"
            ),
            F.zeroifnull(F.array_size(own)).cast("bigint").alias("n_chunks"),
            F.size(removed).cast("bigint").alias("n_removed_chunks"),
        )

    return judged.select("doc_id", "row", F.inline(F.array(let(chunks, rewrite))))


def _find_candidate_chunks(rows: DataFrame, chunks: Column) -> DataFrame:
    """Per document, the indices of its multi-line chunks whose hash occurs more than once. No text is shuffled."""
    hashed = materialise_with_cleanup(
        rows.select(*ROW_KEY, F.posexplode(chunks).alias("index", "chunk"))
        .filter(F.btrim("chunk", F.lit(" \t\n\v\f\r")).contains("\n"))
        .select(*ROW_KEY, "index", F.xxhash64("chunk").alias("chunk_hash")),
        "chunk-hashes",
    )
    repeated = (
        hashed.groupBy("chunk_hash").count().filter("count > 1").select("chunk_hash")
    )
    occurrences = adaptive_join(hashed, repeated, ["chunk_hash"], "left_semi")
    return occurrences.groupBy(*ROW_KEY).agg(F.collect_set("index").alias("nominated"))


def _first_occurrences(with_nominated: DataFrame, chunks: Column) -> DataFrame:
    """Per document, the nominated chunks that come first among those with their bytes.

    A minimum is combined before the shuffle, so a chunk that most documents share leaves each task once.
    """

    def pick(own: Column) -> Column:
        return F.transform(
            "nominated",
            lambda index: F.struct(index.alias("index"), own[index].alias("chunk")),
        )

    texts = with_nominated.select(
        *ROW_KEY, F.inline(F.when(F.col("nominated").isNotNull(), let(chunks, pick)))
    )
    place = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, "index")
    firsts = texts.groupBy("chunk").agg(F.min(place).alias("first")).select("first.*")
    return firsts.groupBy(*ROW_KEY).agg(F.collect_list("index").alias("firsts"))
