"""Run taxi trip ingestion, streaming and reporting jobs. Configure Spark through `spark-submit`."""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripyard.cli.commands import BATCH_JOBS, STREAMS, dataset_jobs, stream_job
from tripyard.cli.options import add_options, call_with_options
from tripyard.session import build_session

_MAX_DISPLAY_ROWS = 50


def build_parser() -> ArgumentParser:
    """Build a parser with top-level batch jobs, streams under `stream` and reports under `run`."""
    parser = ArgumentParser("tripyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    batch_parsers = _add_commands(subparsers, BATCH_JOBS)

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table up to date from a ride topic."
    )
    for command_parser in _add_commands(
        stream_parser.add_subparsers(required=True, metavar="STREAM"), STREAMS
    ):
        add_options(command_parser, stream_job)

    run_parser = subparsers.add_parser(
        "run", help="Run a job over a folder of the input tables."
    )
    batch_parsers += _add_commands(
        run_parser.add_subparsers(required=True, metavar="JOB"), dataset_jobs()
    )
    for command_parser in batch_parsers:
        command_parser.add_argument(
            "--output", help="write any result to a new Parquet folder"
        )
    return parser


def _add_commands(
    subparsers: Any, functions: Iterable[Callable]
) -> list[ArgumentParser]:
    parsers = []
    for function in functions:
        description = inspect.getdoc(function)
        parser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(function=function)
        add_options(parser, function)
        parsers.append(parser)
    return parsers


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected command and display any resulting DataFrame or write it to Parquet."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.function in STREAMS:
        with call_with_options(stream_job, options, spark) as job:
            call_with_options(options.function, options, spark, job)
        return
    result = call_with_options(options.function, options, spark)
    if not isinstance(result, DataFrame):
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
