"""Predefined corpus queries. Each reads Parquet tables such as ``documents.parquet`` from an input folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm import main_text, pieces, secret_scan, toxicity
from funnelhouse.llm.decontamination import flag_contamination
from funnelhouse.llm.frames import materialise_with_cleanup
from funnelhouse.llm.jaccard_join import count_similar_rows, near_duplicate_groups
from funnelhouse.llm.line_dedup import dedup_lines
from funnelhouse.llm.quality_rules import (
    rule_ablation,
    apply_policy,
    build_quality_ledger,
)
from funnelhouse.llm.substring_dedup import dedup_substrings
from funnelhouse.llm.token_counts import length_histogram

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_piece_model(path: str | None = None) -> pieces.PieceModel:
    """Load the SentencePiece model from ``path``, defaulting to the model in ``TOKENIZER_DIR``."""
    return pieces.load_model(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def scanned_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each candidate secret with a random forest trained on the ``labelled_findings`` table."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.fit(
        read_table(spark, folder, "labelled_findings"),
        secret_scan.build_corpus_dictionary(docs),
    )
    return secret_scan.scan(docs, model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels for a deterministic 25% of ids are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word sequences and return each document's word counts and a hash of its remaining text."""
    deduplicated = dedup_substrings(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether it passes the current policy."""
    results = apply_policy(
        materialise_with_cleanup(
            build_quality_ledger(read_table(spark, folder, "documents")),
            "quality-ledger",
        )
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words that fail each quality rule, and those kept with and without it."""
    return rule_ablation(build_quality_ledger(read_table(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def near_copy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact and near duplicates of each document."""
    return count_similar_rows(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on the pages with article markup."""
    pages = read_table(spark, folder, "pages")
    extracted = main_text.extract(
        pages, main_text.fit(main_text.label_by_markup(pages))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the multi-line chunks that appear earlier in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))


def piece_round_trip(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return pieces.round_trip(
        read_table(spark, folder, "documents"), load_piece_model(model_path)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_length_histogram(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with the totals, quantile and truncated token count at each length."""
    return length_histogram(
        read_table(spark, folder, "documents"), load_piece_model(model_path)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with up to 25% of its words edited."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
