"""Command-line interface. See ``python -m casemart --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.cleaning import jobs as cleaning
from casemart.functions.conditions import Condition, between, none_of, one_of
from casemart.learning import jobs as learning
from casemart.linkage import jobs as linkage
from casemart.measures.catalog import MEASURES
from casemart.options import Options
from casemart.plans import jobs as plans
from casemart.reports import jobs as reports
from casemart.session import build_session
from casemart.sources import jobs as sources
from casemart.storage.store import Store
from casemart.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (sources, plans, cleaning, reports, linkage, learning, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_BOOLEAN_FLAGS = [field.name for field in fields(Options) if field.default is False]
_INTEGER_COLUMNS = {
    "fy",
    "fy_month_no",
    "quarter",
    "week",
    "closure_time_band_sort",
    "enquiry_time",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
    elif args.command == "measures":
        print("\n".join(MEASURES))
    else:
        job_kwargs = _job_arguments(args)
        try:
            inspect.signature(JOBS[args.job]).bind(None, args.folder, **job_kwargs)
        except TypeError as exc:
            parser.error(f"{args.job}: {exc}")
        result = _run_job(build_session(args.master), args, job_kwargs)
        result.orderBy(*result.columns[:3]).show(args.show, truncate=False)


def parse_filter(text: str) -> Condition:
    """Read ``column=a|b``, ``column!=a|b`` or ``column=low..high``. The value ``null`` is null."""
    name, separator, values = text.partition("=")
    column = name.removesuffix("!")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form column=value")

    def parse_value(value: str) -> object:
        if value == "null":
            return None
        if column in _INTEGER_COLUMNS:
            return int(value)
        is_date = not {"date", "start"}.isdisjoint(column.split("_"))
        return date.fromisoformat(value) if is_date else value

    if name == column and ".." in values:
        return between(column, *map(parse_value, values.split("..", 1)))
    return (one_of if name == column else none_of)(
        column, *map(parse_value, values.split("|"))
    )


def _job_arguments(args: argparse.Namespace) -> dict[str, object]:
    accepts_output_dir = "output_dir" in inspect.signature(JOBS[args.job]).parameters
    job_kwargs = {
        "output_dir": args.output if accepts_output_dir else None,
        "arrivals_dir": args.arrivals,
        "cache_dir": args.cache,
        "decisions": args.decisions,
        "options": Options(**dict.fromkeys(args.option, True)) if args.option else None,
        "measures": args.measures,
        "by": args.by,
        "where": args.where,
        "since": args.since,
        "report_day": args.report_day,
    }
    return {name: value for name, value in job_kwargs.items() if value is not None}


def _run_job(
    spark: SparkSession, args: argparse.Namespace, job_kwargs: dict[str, object]
) -> DataFrame:
    result = JOBS[args.job](spark, args.folder, **job_kwargs)
    if args.output and "output_dir" not in job_kwargs:
        return Store(spark, args.output).publish(args.job, result)
    return result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casemart", description="A data mart for advice casework."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    subparsers.add_parser("measures", help="list the measures")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "folder", help="folder of extracts or, for reports, of a published model"
    )
    run_parser.add_argument("--output", help="folder to publish the result in")
    run_parser.add_argument(
        "--arrivals", help="folder of arriving files, for the stream jobs"
    )
    run_parser.add_argument("--cache", help="folder of a stored postcode cache")
    run_parser.add_argument(
        "--decisions",
        help="CSV or Parquet file of approved mappings: field, raw, clean",
    )
    run_parser.add_argument(
        "--option", action="append", choices=_BOOLEAN_FLAGS, help="turn a switch on"
    )
    run_parser.add_argument(
        "--measures", nargs="+", choices=MEASURES, metavar="MEASURE"
    )
    run_parser.add_argument("--by", nargs="*", metavar="COLUMN")
    run_parser.add_argument(
        "--where", action="append", type=parse_filter, help=parse_filter.__doc__
    )
    run_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of changes to merge"
    )
    run_parser.add_argument(
        "--report-day", type=date.fromisoformat, help="day that a worklist refers to"
    )
    run_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to show"
    )
    return parser
