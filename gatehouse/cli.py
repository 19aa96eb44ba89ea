"""Command-line interface: list the jobs, or run one and show, save or explain its result."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Mapping, Sequence

from gatehouse.plans.inspection import PlanReport
from gatehouse.registry import Job, get_jobs
from gatehouse.session import build_session
from gatehouse.sources.files import write_parquet


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose and options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=available, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--master", help="a Spark master, unless spark-submit supplies one"
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, as JSON or plain text",
    )
    output = run_parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print so many rows"
    )
    output.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    output.add_argument(
        "--explain", action="store_true", help="print the result's physical plan"
    )
    return parser


def _describe(job: Job) -> str:
    options = list(inspect.signature(job).parameters.values())[2:]
    usage = " ".join(
        [job.__name__, *(f"[{opt.name}={opt.default!r}]" for opt in options)]
    )
    return f"{usage}\n    {inspect.getdoc(job).splitlines()[0]}\n"


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments.

    Pass ``available`` to override the registered jobs.
    """
    available = available or get_jobs()
    parser = _build_parser(available)
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write("".join(map(_describe, available.values())))
        return

    job, options = available[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = build_session(args.master, name=f"gatehouse {args.job}")
    result = job(spark, args.data, **options)
    if args.save:
        write_parquet(result, args.save)
    elif args.explain:
        plan = PlanReport.of(result)
        print(plan.text.rstrip(), plan.summary(), sep="\n\n")
    else:
        result.show(args.show, truncate=60)
