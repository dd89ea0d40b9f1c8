"""Command-line interface. Each job is exposed as a subcommand, with options generated from its parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymix.catalog import JOBS, queries
from staymix.outcome import Outcome
from staymix.session import build_session
from staymix.sources.keyed_table import read_keyed_table
from staymix.streaming.run import Run

_ARGPARSE_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result", None)
    if "checkpoint" in options:
        options["run"] = Run(
            **{field.name: options.pop(field.name) for field in dataclasses.fields(Run)}
        )
    logging.basicConfig()
    logging.getLogger("staymix").setLevel(logging.INFO)
    result = job(build_session(f"staymix {job.__name__}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if isinstance(result, Outcome):
        print(json.dumps(result.figures))
        result = result.rows
    if result_path:
        result.write.parquet(result_path)
    elif job in (run_query, read_keyed_table):
        result.show(truncate=40)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a data directory."""
    return queries()[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="staymix", description="Hotel stay profiles from bookings and weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        if inspect.signature(job).return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--result",
                help="a new Parquet folder for the rows that the command returns",
            )
        return subparser

    for job in JOBS:
        _add_options(
            add_command(job.__name__.replace("_", "-"), job, inspect.getdoc(job)), job
        )
    queries_by_name = dict(sorted(queries().items()))
    subparser = add_command(
        "query",
        run_query,
        "\n".join(
            f"{name}: {_get_docstring_summary(query)}"
            for name, query in queries_by_name.items()
        ),
    )
    subparser.add_argument("name", choices=queries_by_name, metavar="NAME")
    subparser.add_argument("--data-dir", required=True)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is Run:
            _add_options(parser, Run)
        elif parameter.annotation is not SparkSession:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else default_kwargs
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                **kwargs,
            )
