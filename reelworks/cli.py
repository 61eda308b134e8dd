"""Run any job from the command line: ``python -m reelworks JOB --input DIR --output DIR --run-date DATE``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from reelworks.plans import (
    audience,
    audit,
    billing,
    catalogue,
    charts,
    delivery,
    delivery_counts,
    dumps,
    intake,
    learning,
    loading,
    playback,
    ratings,
    recommendations,
    refresh,
    retention,
    spellings,
)
from reelworks.policy import RUN_DATE
from reelworks.session import build_session
from reelworks.streaming import audience as audience_streams
from reelworks.streaming import playback as playback_streams
from reelworks.streaming import records as record_streams
from reelworks.streaming.runner import TriggerConfig

JOB_MODULES = (
    loading,
    dumps,
    spellings,
    intake,
    audit,
    catalogue,
    ratings,
    recommendations,
    charts,
    audience,
    playback,
    delivery,
    delivery_counts,
    billing,
    retention,
    refresh,
    learning,
    record_streams,
    playback_streams,
    audience_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose signatures start with ``spark, input_dir``, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = dict(args.option)
    if unknown_options := options.keys() - job_params.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")

    common_kwargs = {
        "output_dir": args.output,
        "run_date": args.run_date,
        "week": args.run_date,
        "pace": TriggerConfig(args.files_per_batch, args.interval),
    }
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in job_params
    } | options
    result = job(build_session(args.master), args.input, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="the export folder")
    common.add_argument(
        "--output", help="the warehouse folder; without it, the run is a trial"
    )
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=RUN_DATE,
        help="default: %(default)s",
    )
    common.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="a job's own, such as wrap=true",
    )
    common.add_argument("--save", help="a new folder to write the whole result to")
    common.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show if the result is not saved",
    )
    common.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    common.add_argument(
        "--files-per-batch", type=int, help="streams: the most files in one micro-batch"
    )
    common.add_argument(
        "--interval", help="streams: keep running, with a micro-batch every so often"
    )

    parser = argparse.ArgumentParser(
        prog="reelworks", description="Data jobs for a video-on-demand service."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
