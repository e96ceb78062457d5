"""Run one corpus job over a folder of Parquet tables, and store its whole result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logfold.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.secret_spans,
    queries.chat_transcripts,
    queries.source_mix,
    queries.packed_pieces,
    queries.shard_manifest,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        help_text = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=help_text)
        subparser.add_argument("corpus", help="folder of the corpus's Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("logfold").getOrCreate()
    )
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
