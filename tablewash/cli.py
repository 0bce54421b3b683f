"""Clean, validate and load film data."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablewash.errors import TablewashError
from tablewash.models import linkage, offsets, recommender, revenue, synonyms
from tablewash.operators.unions import labelled_union
from tablewash.plans import (
    bridges,
    catalogue,
    deliveries,
    history,
    incremental,
    movies,
    quality,
    ratings,
    reconciliation,
    refresh,
    summaries,
    wiki,
    wiki_profile,
)
from tablewash.session import build_session
from tablewash.sinks.loading import LoadReport, write_replace_rows
from tablewash.sinks.targets import Target, open_table

# Read from the environment to keep the password out of the process list and shell history.
PASSWORD_VARIABLE = "TABLEWASH_JDBC_PASSWORD"

_JOB_MODULES = (
    wiki,
    wiki_profile,
    catalogue,
    bridges,
    ratings,
    movies,
    reconciliation,
    quality,
    summaries,
    deliveries,
    refresh,
    incremental,
    history,
    offsets,
    recommender,
    revenue,
    linkage,
    synonyms,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.command(spark or build_session(args.master), args)
    except (TablewashError, PySparkException, Py4JJavaError) as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else error
        )
        print("error:", str(message).strip().partition("\n")[0], file=sys.stderr)
        return 1


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of Parquet tables, keyed by name."""
    return {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    paths = (args.wiki, args.metadata, args.ratings)
    result = refresh.run_etl(
        spark, *paths, _build_target(args), args.with_rating_counts, args.strict
    )
    for report in result.loads.values():
        _print_load_result(report)
    print(f"rejected files: {result.rejected_files.count()}")
    print(f"catalogue rows that do not convert: {result.quarantined_rows.count()}")
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    rejected_by_source = {
        source: deliveries.folder_delivery(
            spark, getattr(args, source), source
        ).rejected
        for source in deliveries.READERS
    }
    rejected_df = labelled_union(rejected_by_source, "source").select(
        "source", "file_name", "status", "detail"
    )
    n_rejected = rejected_df.count()
    print(f"rejected files: {n_rejected}")
    if n_rejected:
        rejected_df.orderBy("source", "file_name").show(args.show, truncate=False)
    return 1 if n_rejected else 0


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> int:
    table = open_table(spark, _build_target(args), "ratings")
    report = refresh.load_rating_files(
        args.path, table, on_progress=lambda n: print(n, "rows read")
    )
    _print_load_result(report)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = discover_jobs()[args.job]
    destinations = {"target": _build_target(args), "folder": args.target}
    job_params = inspect.signature(job).parameters
    options = {
        name: value for name, value in destinations.items() if name in job_params
    }
    result_df = job(
        spark, args.data_dir, **options, **_parse_job_arguments(job, args.set)
    )
    if args.target and not options:
        _print_load_result(
            write_replace_rows(
                result_df, open_table(spark, _build_target(args), args.job)
            )
        )
    else:
        result_df.show(args.show, truncate=40)
    return 0


def _parse_job_arguments(
    job: Callable[..., DataFrame], pairs: Sequence[Sequence[str]]
) -> dict:
    """Parse name/value pairs into job arguments, casting each to the type of its default.

    A parameter with a tuple default collects all values passed under its name.
    """
    default_types = {
        p.name: type(p.default) for p in inspect.signature(job).parameters.values()
    }
    settable_types = {
        name: param_type
        for name, param_type in default_types.items()
        if param_type in (int, float, str, tuple)
    }
    arguments = {}
    try:
        for name, value in pairs:
            param_type = settable_types[name]
            arguments[name] = (
                (*arguments.get(name, ()), value)
                if param_type is tuple
                else param_type(value)
            )
    except (KeyError, ValueError) as error:
        supported = ", ".join(
            f"{name} ({param_type.__name__})"
            for name, param_type in settable_types.items()
        )
        raise TablewashError(
            f"{job.__name__} lets you set: {supported or 'nothing'}"
        ) from error
    return arguments


def _build_target(args: argparse.Namespace) -> Target | None:
    options = dict(args.option)
    if PASSWORD_VARIABLE in os.environ:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    return Target(args.target, options) if args.target else None


def _print_load_result(report: LoadReport) -> None:
    print(f"{report.table_name}: {report.outcome}, {report.stored_rows} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewash", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "read raw files and replace the movies and ratings tables"
    )
    _add_source_arguments(refresh_parser)
    _add_target_arguments(refresh_parser, required=True)
    refresh_parser.add_argument(
        "--with-rating-counts", action="store_true", help="store movies_with_ratings"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="stop at a broken file or row"
    )

    _add_source_arguments(
        add_command("validate", _validate, "list the files that a refresh would reject")
    )

    ratings_parser = add_command(
        "load-ratings", _load_ratings, "copy ratings CSV files, resuming after a stop"
    )
    ratings_parser.add_argument("path", help="a file, folder or glob")
    _add_target_arguments(ratings_parser, required=True)

    job_listing = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    run_parser = add_command(
        "run",
        _run,
        "run a job over a folder of Parquet tables, and print its result or store it in a target",
        epilog=f"jobs:\n{job_listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter of the job, such as the key to inspect; repeat it to give a list",
    )
    _add_target_arguments(run_parser, required=False)
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    for source in deliveries.READERS:
        parser.add_argument(f"--{source}", required=True, help="a file, folder or glob")


def _add_target_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--target", required=required, help="folder, catalog:DATABASE or jdbc: URL"
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help=f"a JDBC option such as user; the password is read from {PASSWORD_VARIABLE}",
    )
