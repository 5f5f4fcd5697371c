"""Command-line interface with one subcommand per job. Options come from the job's keyword-only parameters."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.catalog import JOBS
from wardlake.clock import local_now
from wardlake.run import Run
from wardlake.session import build_session, scratch_scope

TYPE_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        option
        for option in parameters
        if option.kind is option.KEYWORD_ONLY and option.name != "now"
    ]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    if option.annotation is bool:
        subparser.add_argument(flag, action="store_true")
        return
    required = option.default is option.empty
    value_type = next(iter(typing.get_args(option.annotation)), option.annotation)
    subparser.add_argument(
        flag,
        type=TYPE_PARSERS.get(value_type, str),
        nargs="+" if typing.get_origin(option.annotation) is Sequence else None,
        required=required,
        default=None if required else option.default,
        help=None if required or not option.default else "default: %(default)s",
    )


def build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Run one of the lake's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("--data", required=True, help="the folder of raw tables")
        subparser.add_argument(
            "--lake",
            help="the lake's root; without it, the job writes only to scratch space",
        )
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="local time of the run; default: the clock",
        )
        subparser.add_argument(
            "--output", help="a new folder for the job's result, as Parquet"
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="finish the job, then fail if it logged problems",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def create_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    now = args.now or local_now()
    return Run(spark, args.lake, now) if args.lake else Run.trial(spark).at(now)


def run_job(run: Run, args: argparse.Namespace) -> DataFrame:
    """Call a job with parsed arguments. Jobs that write receive ``run``; read-only jobs receive ``now``."""
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    context = {"run": run, "now": run.now}
    options |= {
        name: value
        for name, value in context.items()
        if name in inspect.signature(job).parameters
    }
    return job(run.spark, args.data, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and clean up its scratch data whether it succeeds or fails.

    Rows contain personal data, so a preview is printed only when the job's output is not persisted.
    """
    args = build_argument_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark, args.job):
        run = create_run(spark, args)
        result_df = run_job(run, args)
        if args.output:
            result_df.write.parquet(args.output)
        elif not (args.lake and "run" in inspect.signature(JOBS[args.job]).parameters):
            result_df.show(truncate=60)
    if args.strict and run.problems:
        sys.exit(
            "Problems were logged: "
            + ", ".join(f"{count} in logs/{log}" for log, count in run.problems)
        )
