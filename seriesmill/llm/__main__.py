"""Run a corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriesmill.llm import queries
from seriesmill.llm.token_files import write_token_files
from seriesmill.scratch import scratch_scope
from seriesmill.session import build_session

REPORTS = (
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.benchmark_leaks,
    queries.licenses,
    queries.secret_spans,
    queries.languages,
    queries.fingerprints,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seriesmill.llm", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*] (default: what spark-submit was given)"
    )
    subparsers = parser.add_subparsers(required=True)
    for report in REPORTS:
        subparsers.add_parser(report.__name__, help=report.__doc__).set_defaults(
            report=report
        )
    tokens_parser = subparsers.add_parser(
        "token_files", help="Write the documents as binary files of token ids."
    )
    tokens_parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    tokens_parser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends each document"
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope():
        if "report" in args:
            args.report(spark, args.data).write.parquet(args.output)
        else:
            docs_df = queries.read_table(spark, args.data, "documents")
            write_token_files(docs_df, args.output, args.tokenizer, args.end_id)


if __name__ == "__main__":
    main()
