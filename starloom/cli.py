"""Command-line interface: ``python -m starloom JOB SOURCE [options]``, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import Period
from starloom.jobs import JOBS, Job
from starloom.session import build_session
from starloom.sources.jdbc import Database
from starloom.sources.operational import SINGULAR_TABLE_MAPPINGS, Source
from starloom.sources.stores import FolderStore
from starloom.warehouse.database import database_totals, refresh_database

_ARGUMENT_PARSERS = {
    Period: Period.parse,
    date: date.fromisoformat,
    int: int,
    float: float,
}
_REFRESH_DATABASE_COMMAND = "refresh_database"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show its result or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    result_df = _run_job(build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    is_database = args.source.startswith("jdbc:")
    store = (
        _create_database(spark, args.source, args.jdbc_options)
        if is_database
        else FolderStore(spark, args.source)
    )
    source = Source(store, SINGULAR_TABLE_MAPPINGS if args.singular_names else None)
    if args.job == _REFRESH_DATABASE_COMMAND:
        target = _create_database(
            spark, args.target_url, args.target_options or args.jdbc_options
        )
        refresh_database(
            source,
            target,
            **{
                name: getattr(args, name)
                for name in _get_job_defaults(refresh_database)
            },
        )
        return database_totals(target)
    job = JOBS[args.job]
    return job(
        spark, source, **{name: getattr(args, name) for name in _get_job_defaults(job)}
    )


def _create_database(
    spark: SparkSession, url: str, options_path: Path | None
) -> Database:
    return Database(
        spark, url, json.loads(options_path.read_text()) if options_path else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Build and query the rental warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in {_REFRESH_DATABASE_COMMAND: refresh_database, **JOBS}.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "source", help="the folder of the operational tables, or a JDBC URL"
        )
        command.add_argument(
            "--jdbc-options",
            type=Path,
            help="a JSON file with the user, password and other options",
        )
        command.add_argument(
            "--singular-names",
            action="store_true",
            help="the tables are called rental, film, ...",
        )
        command.add_argument("--output", help="a new path to write the result to")
        command.add_argument(
            "--show", type=int, default=20, help="rows to print if there is no --output"
        )
        if name == _REFRESH_DATABASE_COMMAND:
            command.add_argument(
                "target_url", help="the JDBC URL of the warehouse database"
            )
            command.add_argument(
                "--target-options",
                type=Path,
                help="its options, if they differ from the source's",
            )
        for option, default in _get_job_defaults(job).items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_infer_argument_options(default),
            )
    return parser


def _get_job_defaults(job: Job) -> dict[str, Any]:
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _infer_argument_options(default: Any) -> dict[str, Any]:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "*", **_infer_argument_options(default[0])}
    return {"type": _ARGUMENT_PARSERS.get(type(default), str)}
