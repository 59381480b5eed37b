"""Command-line interface: ``python -m rackrank JOB --input DIR --output DIR [options]``.

Each job is a subcommand whose options are the job's keyword-only arguments.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
import types
import typing
from collections import abc
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rackrank import plans, streaming
from rackrank.session import build_session
from rackrank.sources import filesystem
from rackrank.sources.outputs import check_inputs_under_folder, store
from rackrank.sources.scratch import scratch_scope
from rackrank.sources.tables import TablePaths

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                pkgutil.resolve_name(module.name), inspect.isfunction
            )
            for name, function in functions:
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and leading_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rackrank", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for what the job writes"
        )
        for flag, metavar, doc in (
            ("--table", "NAME=PATH", "take one source table from another path"),
            (
                "--column",
                "NAME=HEADER",
                "find one column under another name in CSV files",
            ),
        ):
            subparser.add_argument(
                flag,
                type=_assignment,
                action="append",
                default=[],
                metavar=metavar,
                help=doc,
            )
        subparser.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            help="whether CSV fields may span lines; by default that is found out while reading",
        )
        subparser.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        for option, hint, default in _get_job_options(job):
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, default=default, **_build_argument_kwargs(hint, default)
            )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = build_parser()
    args = parser.parse_args(argv)
    paths = dict(args.table)
    headers = dict(args.column)
    try:
        args.tables = TablePaths(args.input, paths, headers, args.multi_line)
    except ValueError as exc:
        parser.error(str(exc))
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write its output to ``result`` unless the job already wrote it."""
    job = args.job
    options = {option: getattr(args, option) for option, _, _ in _get_job_options(job)}
    with scratch_scope(spark):
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = args.output
        result = job(spark, args.tables, **options)
        in_output_dir = check_inputs_under_folder(result, args.output)
        if not (in_output_dir and all(in_output_dir)):
            output_df = result.coalesce(1) if result.isLocal() else result
            result = store(output_df, filesystem.join(args.output, "result"))
        if args.show:
            result.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rackrank").setLevel(logging.INFO)
    run(build_session(), args)


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(
            f"expected a name, '=' and a value, but got {text!r}"
        )
    return name, value


def _get_job_options(job: Job) -> list[tuple[str, object, object]]:
    hints = typing.get_type_hints(job)
    parameters = inspect.signature(job).parameters.values()
    return [
        (p.name, hints[p.name], p.default)
        for p in parameters
        if p.kind is p.KEYWORD_ONLY
    ]


def _build_argument_kwargs(hint, default) -> dict:
    """Build the ``add_argument`` kwargs for an option from its type hint and default."""
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    origin = typing.get_origin(hint)
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin in (abc.Callable, abc.Mapping):
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    help_kwargs = {} if default is None else {"help": f"default: {default}"}
    if origin is abc.Sequence:
        return {"type": typing.get_args(hint)[0], "nargs": "+", **help_kwargs}
    return {"type": dt.date.fromisoformat if hint is dt.date else hint, **help_kwargs}
