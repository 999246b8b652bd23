"""Command-line interface for running a corpus operator on the tables in a data directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import build_session

REPORTS = (
    queries.main_texts,
    queries.quality_verdicts,
    queries.toxicity_verdicts,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.shard_placement,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and write it to a new directory, or print its first rows."""
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="report", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; otherwise it is printed"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"tickloom {args.name}")
    result_df = args.report(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
