"""Command-line interface: ``python -m tallyloom list`` and ``python -m tallyloom run JOB --source FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import fields

from tallyloom.catalog import JOB_GROUPS
from tallyloom.errors import TallyloomError
from tallyloom.operators.selection import Selection
from tallyloom.runtime import build_session
from tallyloom.sources.store import TableStore

_FILTERS = [field.name for field in fields(Selection)]


def get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _build_parser(job_names: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--source",
        required=True,
        help="the folder of raw tables, or the output of a build",
    )
    run_parser.add_argument(
        "--output",
        help="where the job writes its tables, and its result as results/JOB",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    run_parser.add_argument("--seed", type=int, help="for jobs that draw at random")
    filter_group = run_parser.add_argument_group(
        "filters, for jobs that take a selection"
    )
    for name in _FILTERS:
        filter_group.add_argument(
            f"--{name.replace('_', '-')}",
            nargs="+",
            type=int if name == "years" else str,
        )
    return parser


def _build_job_options(
    job: Callable, parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict:
    job_params = inspect.signature(job).parameters
    options = {} if args.seed is None else {"seed": args.seed}
    if filters := {
        name: getattr(args, name) for name in _FILTERS if getattr(args, name)
    }:
        options["selection"] = Selection(**filters)
    if unsupported := [name for name in options if name not in job_params]:
        parser.error(f"{args.job} takes no {' and no '.join(unsupported)}")
    return (
        {**options, "output_dir": args.output}
        if "output_dir" in job_params
        else options
    )


def main(
    argv: Sequence[str] | None = None,
    groups: Mapping[str, Sequence[Callable]] = JOB_GROUPS,
) -> int:
    jobs_by_name = {job.__name__: job for jobs in groups.values() for job in jobs}
    parser = _build_parser(jobs_by_name)
    args = parser.parse_args(argv)
    if args.command == "list":
        for group, jobs in groups.items():
            print(
                f"{group}:",
                *(f"  {job.__name__:<33}{get_job_summary(job)}" for job in jobs),
                sep="\n",
            )
        return 0

    job = jobs_by_name[args.job]
    options = _build_job_options(job, parser, args)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = job(spark, args.source, **options)
    except TallyloomError as error:
        print(f"{args.job} stopped: {error}", file=sys.stderr)
        return 1
    if args.output:
        result_df = TableStore(spark, args.output).publish(
            f"results/{args.job}", result_df
        )
    result_df.show(args.rows, truncate=40)
    return 0
