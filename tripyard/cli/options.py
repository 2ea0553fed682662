"""Generate CLI options from job signatures and convert parsed values to function arguments."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tripyard.fleets import Fleet, fleet_named
from tripyard.periods import Interval, Month
from tripyard.plans.api.loads import Destination
from tripyard.sources.csv_files import CsvFolder
from tripyard.sources.topics import Topic, topic_at
from tripyard.sources.trip_files import TripFolder, TripSource
from tripyard.storage.table import Table, read_rows
from tripyard.streaming.job import StreamJob

# Parsers for option strings, keyed by parameter type.
_PARSERS: dict[Any, Callable[[str], object]] = {
    int: int,
    int | None: int,
    float: float,
    Fleet: fleet_named,
    Interval: Interval.parse,
    Month: Month.parse,
    Topic: topic_at,
}

# Factories for types passed as paths. These run once a SparkSession is available.
_RESOURCE_FACTORIES: dict[Any, Callable[[SparkSession, str], object]] = {
    CsvFolder: CsvFolder,
    DataFrame: read_rows,
    Destination: Destination,
    Table: Table,
    TripSource: TripFolder,
}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.annotation not in (SparkSession, StreamJob)
        and get_origin(parameter.annotation) is not Mapping
    ]


def _get_type_parser(annotation: Any) -> Callable[[str], object]:
    def parse(text: str) -> object:
        try:
            return _PARSERS.get(annotation, str)(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error

    return parse


def add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add an option for each CLI parameter. Parameters without a default are required."""
    for parameter in _get_cli_parameters(function):
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        if annotation is bool:
            kwargs["action"] = BooleanOptionalAction
        elif get_origin(annotation) in (Iterable, Sequence):
            kwargs |= {"nargs": "+", "type": _get_type_parser(get_args(annotation)[0])}
        else:
            kwargs["type"] = _get_type_parser(annotation)
        help_text = None if required else "default: %(default)s"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", help=help_text, **kwargs
        )


def call_with_options(
    function: Callable,
    options: Namespace,
    spark: SparkSession,
    job: StreamJob | None = None,
) -> Any:
    """Call a function with the parsed options, injecting `spark` or `job` if it accepts them."""
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: value
        for name, value in (("spark", spark), ("job", job))
        if name in parameters
    }
    for parameter in _get_cli_parameters(function):
        value, factory = getattr(options, parameter.name), _RESOURCE_FACTORIES.get(
            parameter.annotation
        )
        kwargs[parameter.name] = factory(spark, value) if factory else value
    return function(**kwargs)
