"""Token counts from an exact histogram of encoded lengths.

The corpus is tokenised once and aggregated to one row per length. A corpus of n tokens has at most sqrt(2n)
distinct document lengths, so the histogram is comparatively tiny. Its suffix sums give totals, quantiles and the
tokens lost at any context limit without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.frames import materialise_with_cleanup, text_of
from funnelhouse.llm.pieces import PieceModel, encoded_length

# Suffix sums are computed in parallel within blocks of this many lengths, then across the per-block totals.
_BLOCK_LENGTHS = 4096


def length_histogram(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per encoded length ``n_tokens`` (including BOS and EOS tokens), with these columns.

    - ``n_documents``: the number of documents with that length.
    - ``documents_at_least`` and ``tokens_at_least``: document and token counts for that length or longer.
    - ``total_documents`` and ``total_tokens``: document and token counts for the whole corpus.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.
    - ``quantile``: the fraction of documents with that length or shorter.

    Duplicate rows are counted, and null text is treated as empty. An empty corpus returns no rows.
    """
    lengths = docs.select(encoded_length(text_of(), model).alias("n_tokens"))
    return with_suffix_sums(
        materialise_with_cleanup(
            lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents")),
            "lengths",
        )
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build the histogram from ``n_tokens`` and ``n_documents`` rows. Pass a union of histograms to merge them."""
    length = F.col("n_tokens")
    n_documents = F.col("n_documents")
    merged = counts.groupBy("n_tokens").agg(F.sum(n_documents).alias("n_documents"))
    binned = merged.withColumn("block", F.floor(length / _BLOCK_LENGTHS))
    metrics = {"documents": n_documents, "tokens": length * n_documents}

    later_blocks_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_blocks_window = later_blocks_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = binned.groupBy("block").agg(
        *(F.sum(metric).alias(unit) for unit, metric in metrics.items())
    )
    offsets = block_totals.select(
        "block",
        *(
            F.zeroifnull(F.sum(unit).over(later_blocks_window)).alias(f"later_{unit}")
            for unit in metrics
        ),
        *(
            F.sum(unit).over(all_blocks_window).alias(f"total_{unit}")
            for unit in metrics
        ),
    )

    block_window = Window.partitionBy("block").orderBy(length.desc())
    sums = [
        (F.sum(n).over(block_window) + F.col(f"later_{unit}")).alias(f"{unit}_at_least")
        for unit, n in metrics.items()
    ]
    histogram = binned.join(offsets, "block").select(
        length, n_documents, *sums, "total_documents", "total_tokens"
    )
    return histogram.selectExpr(
        "*",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        "(total_documents - documents_at_least + n_documents) / total_documents AS quantile",
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the tokens kept and lost for each ``context_limit``."""
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    # Suffix sums decrease with length, so the maximum is the value at the first length above the limit.
    n_truncated = F.zeroifnull(
        F.max(F.when(exceeds_limit, F.col("documents_at_least")))
    )
    tokens_lost = F.zeroifnull(
        F.max(F.when(exceeds_limit, F.col("tokens_at_least")))
    ) - n_truncated * F.col("context_limit")
    return with_limits.groupBy("context_limit").agg(
        n_truncated.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_count = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("n_documents")
    )
    with_probabilities = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = with_probabilities.filter(
        cumulative_count >= F.col("share") * F.col("total_documents")
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
