"""Run any job from the command line: ``python -m yieldcast JOB INPUT_DIR``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from yieldcast import catalog
from yieldcast.session import build_session
from yieldcast.settings import from_json
from yieldcast.sources import Store

_log = logging.getLogger(__name__)


def _build_parser(jobs: Mapping[str, catalog.Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {catalog.get_doc_summary(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="yieldcast",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("input_dir", metavar="INPUT_DIR", help="folder of input tables")
    parser.add_argument("--output", help="folder of stored tables (default: a new one)")
    parser.add_argument(
        "--options", type=Path, help="JSON file with the job's keyword arguments"
    )
    parser.add_argument(
        "--export", help="write the returned rows as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=10, help="how many returned rows to print"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, catalog.Job] | None = None
) -> None:
    """Run the selected job. ``jobs`` defaults to all batch and streaming jobs."""
    jobs = jobs or catalog.jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = from_json(json.loads(args.options.read_text())) if args.options else {}
    if unknown := sorted(set(options) - set(catalog.options(job))):
        parser.error(
            f"{args.job} takes the options {catalog.options(job)}, not {unknown}"
        )
    if args.output and not catalog.uses_output(job):
        parser.error(
            f"{args.job} stores nothing; use --export to keep the rows it returns"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("yieldcast").setLevel(logging.INFO)
    spark = build_session()
    if catalog.uses_output(job):
        options["output_dir"] = Store(spark, args.output).location.path
        _log.info("output folder: %s", options["output_dir"])
    result_df = job(spark, args.input_dir, **options)
    if args.export:
        result_df.write.parquet(args.export)
        result_df = spark.read.parquet(args.export)
    if args.show:
        result_df.show(args.show)
