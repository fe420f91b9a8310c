"""Run one corpus operator with its production settings and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from brandloom.llm import queries
from brandloom.session import job_session
from brandloom.sources.files import Location

JOBS = (
    queries.quality_selection,
    queries.line_dedup,
    queries.passage_dedup,
    queries.suffix_dedup,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.sequence_packing,
    queries.archive_round_trip,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m brandloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of tables, as NAME.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with job_session() as spark:
        if Location(spark, args.output).exists():
            parser.error(f"{args.output} already exists")
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
