"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the last preserve
their input columns. Null text is dropped by the first stage, and passed through or encoded as empty by the
others. Duplicate rows are reduced to one, and an empty corpus produces an empty result.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm import pieces
from funnelhouse.llm.decontamination import drop_contaminated
from funnelhouse.llm.frames import materialise_with_cleanup
from funnelhouse.llm.jaccard_join import drop_near_duplicates
from funnelhouse.llm.line_dedup import remove_duplicate_chunks
from funnelhouse.llm.quality_rules import filter_by_policy
from funnelhouse.llm.queries import load_piece_model, read_table
from funnelhouse.llm.stage_tables import StageTables
from funnelhouse.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen chunks of lines, drop documents that contain only those, and recompute ``n_chars``."""
    deduplicated = remove_duplicate_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, its token count and the SHA-256 of the decoded text."""
    return pieces.round_trip(docs, load_piece_model()).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result as Parquet.

    Stage tables are persisted in ``output`` if given, or written to the shared scratch directory otherwise.
    Reusing an ``output`` directory resumes after its last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_tables = StageTables(spark, output, sf_dir) if output else None
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            stage_tables.table(name, compute)
            if stage_tables
            else materialise_with_cleanup(compute(), name)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; name it again to resume",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    run(build_session(), options.input, options.output)


if __name__ == "__main__":
    main()
