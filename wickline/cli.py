"""Command-line interface for managing and querying a warehouse and running named queries."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.catalog import named_commands, named_queries
from wickline.session import create_session

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in named_commands().items():
        _add_command(subparsers, name, function)
    query_subparsers = subparsers.add_parser(
        "run", help="Run a named query or job."
    ).add_subparsers(required=True, metavar="NAME")
    for name, function in named_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(
    subparsers, name: str, function: Callable[..., DataFrame | None]
) -> None:
    """Register a subcommand from a function's signature and docstring.

    Positional parameters after `spark` become positional arguments, and keyword-only parameters become options.
    Hard-coded date and time defaults would be wrong for real data, so they are overridden: `--now` defaults
    to the current time, and other options with such defaults are required.
    """
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        converter = _PARSERS.get(param_type, param_type)
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.kind != parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, type=converter)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif isinstance(parameter.default, date):
            parser.add_argument(
                flag,
                type=converter,
                default=datetime.now(UTC),
                required=parameter.name != "now",
            )
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    parser.set_defaults(function=function)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    output_path = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)

    result = function(SparkSession.getActiveSession() or create_session(), **arguments)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(40, truncate=40)
