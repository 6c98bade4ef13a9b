"""Run a ready-made training-data query on a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import get_session

QUERIES = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.shingle_duplicates,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.sentencepiece_round_trip,
    queries.packed_windows,
    queries.token_store_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; by default it is shown"
        )
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or get_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
