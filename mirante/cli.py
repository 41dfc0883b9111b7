"""Command-line interface with one subcommand per job. Options are derived from each job's function signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from mirante import folders
from mirante.jobs import JOBS
from mirante.session import build_session
from mirante.sinks.publish import sink_delimited, sink_table

RESULT_WRITERS = {"parquet": sink_table, "csv": sink_delimited}

_ARG_PARSERS = {
    date: date.fromisoformat,
    str | int: lambda text: int(text) if text.isdecimal() else text,
}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        is_collection = get_origin(param_type) is not None
        param_type = get_args(param_type)[0] if is_collection else param_type
        default = date.today() if parameter.name == "run_date" else parameter.default
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_ARG_PARSERS.get(param_type, param_type),
            nargs="*" if is_collection else None,
            required=default is parameter.empty,
            default=default,
            help=None if default in (None, parameter.empty) else "default: %(default)s",
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        param_type = parameter.annotation
        return (
            param_type(**_build_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mirante", description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="DIR",
            help="save the result in this new folder instead of showing it",
        )
        subparser.add_argument(
            "--result-format", choices=RESULT_WRITERS, default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mirante").setLevel(logging.INFO)
    spark, job = build_session(), jobs[args.job]
    if args.result and folders.exists(spark, args.result):
        raise SystemExit(f"{args.result} exists already.")
    result_df = job(spark, **_build_kwargs(job, args))
    if args.result:
        RESULT_WRITERS[args.result_format](result_df, args.result)
    else:
        result_df.show()
