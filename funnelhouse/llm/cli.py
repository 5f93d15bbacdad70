"""Apply one corpus operator to the Parquet tables of a folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from funnelhouse.llm import queries
from funnelhouse.session import build_session

COMMANDS = (
    queries.quality_verdicts,
    queries.quality_ablation,
    queries.line_deduplicated,
    queries.repeated_substrings,
    queries.near_duplicates,
    queries.near_copy_counts,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.scanned_secrets,
    queries.page_texts,
    queries.piece_round_trip,
    queries.token_length_histogram,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="funnelhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    result = args.query(build_session(), args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)
