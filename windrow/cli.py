"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from typing import Any

from windrow import registry
from windrow.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, registry.Job] | None = None
) -> None:
    jobs = jobs or registry.jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:32}{registry.get_job_description(jobs[name])}")
        return

    job = jobs.get(args.job)
    if job is None:
        parser.error(f"there is no job named {args.job}; see 'windrow list'")
    supported_options = list(inspect.signature(job).parameters)[2:]
    if args.command == "describe":
        print(
            f"{inspect.getdoc(job)}\n\nOptions: {', '.join(supported_options) or 'none'}"
        )
        return

    options = dict(args.option)
    if args.output_dir:
        options["output_dir"] = args.output_dir
    if unknown_options := sorted(set(options) - set(supported_options)):
        parser.error(f"{args.job} does not take {', '.join(unknown_options)}")
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windrow", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "describe", help="explain a job and name its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output-dir", help="the folder under which the job keeps its tables"
    )
    run_parser.add_argument(
        "--result",
        help="a new folder to write the result to, instead of showing its first rows",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a job option; the value is JSON or plain text",
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
