"""Command-line interface to list jobs, run a job, or inspect a job's output directory."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skytypes.jobs import JOBS, TOPICS
from skytypes.reporting import logger
from skytypes.settings import (
    build_job_kwargs,
    get_job_defaults,
    load_settings,
    resolve_source,
)
from skytypes.storage.files import Location
from skytypes.storage.journal import Journal


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid settings or input, print an error and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytypes", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and show its settings"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")
    describe_parser.set_defaults(command=_describe)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--tables", metavar="FOLDER", help="folder of Parquet tables to read"
    )
    run_parser.add_argument(
        "--settings", metavar="FILE", help="TOML file with the job's settings"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one setting",
    )
    run_parser.add_argument(
        "--result", metavar="FOLDER", help="write the result to this new folder"
    )
    run_parser.set_defaults(command=_run)

    status_parser = subparsers.add_parser(
        "status", help="show what a job's output folder holds, as JSON"
    )
    status_parser.add_argument("output", metavar="FOLDER")
    status_parser.set_defaults(command=_status)
    return parser


def _list(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for topic, jobs in TOPICS.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, default in get_job_defaults(job).items():
        print(f"  {name} = {default!r}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = load_settings(options.settings, options.set)
    source = resolve_source(settings, options.tables)
    job_kwargs = build_job_kwargs(job, settings)
    spark = SparkSession.builder.appName(f"skytypes {options.job}").getOrCreate()
    if options.result and Location(spark, options.result).exists():
        raise ValueError(f"{options.result} already exists")
    result_df = job(spark, source, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _status(options: argparse.Namespace) -> None:
    journal = Journal(
        SparkSession.builder.appName("skytypes status").getOrCreate(), options.output
    )
    if not (latest := journal.latest()):
        raise FileNotFoundError(f"no step has finished in {options.output}")
    status = {
        "steps": latest.number + 1,
        "tables": journal.current_folders(),
        "superseded": journal.superseded_folders(),
        "facts": latest.facts,
    }
    print(json.dumps(status, indent=2))
