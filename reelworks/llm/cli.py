"""Run one operator on a corpus directory: ``python -m reelworks.llm JOB --input DIR --save DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from reelworks.llm import queries
from reelworks.session import build_session

JOBS = (
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.formatted_chats,
    queries.near_duplicates,
    queries.archived_captures,
    queries.quality_scores,
    queries.packed_pieces,
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.spelling_variants,
    queries.quality_verdicts,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    args = _build_parser().parse_args(argv)
    result = args.job(build_session(args.master), args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelworks.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("--input", required=True, help="the corpus folder")
        job_parser.add_argument(
            "--save", help="a new folder to write the whole result to"
        )
        job_parser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        job_parser.set_defaults(job=job)
    return parser
