"""Command line: run a job over a data folder, or work on CSV files directly."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formsift.operators.cleaning import CleaningRules
from formsift.plans import (
    audits,
    backgrounds,
    cleaning,
    encoding,
    files,
    filling,
    intake,
    learning,
    salaries,
    streams,
    technologies,
    waves,
)
from formsift.sources.storage import Files

_JOB_MODULES = (
    cleaning,
    files,
    intake,
    waves,
    audits,
    filling,
    salaries,
    encoding,
    backgrounds,
    technologies,
    learning,
    streams,
)
JOBS = {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formsift", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job over a folder of Parquet tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="folder for the tables and models that the job stores"
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )

    overview = subparsers.add_parser(
        "overview", help="types and statistics of CSV input"
    )
    overview.add_argument("source", help="CSV file, folder or glob")

    clean = subparsers.add_parser("clean", help="clean a raw CSV export")
    clean.add_argument("source", help="CSV file, folder or glob")
    clean.add_argument(
        "target", help="folder for the cleaned CSV; earlier output is replaced"
    )
    clean.add_argument(
        "--rules", metavar="FILE", help="JSON with the cleaning rules to change"
    )
    for subparser in (overview, clean):
        subparser.add_argument(
            "--multi-line", action="store_true", help="quoted fields span lines"
        )

    gather = subparsers.add_parser(
        "gather", help="join a folder's *.csv shards into one file"
    )
    gather.add_argument("folder")
    gather.add_argument("file")
    return parser


def _accepts_output_dir(job_name: str) -> bool:
    return "output_dir" in inspect.signature(JOBS[job_name]).parameters


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {"output_dir": args.output} if args.output else {}
    result_df = JOBS[args.job](spark, args.data_dir, **options)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "run":
        return _run_job(spark, args)
    if args.command == "overview":
        return files.profile_csv(spark, args.source, args.multi_line)
    if args.command == "clean":
        rules = (
            CleaningRules(**Files(spark).read_json(args.rules)) if args.rules else None
        )
        return files.clean_csv(spark, args.source, args.target, rules, args.multi_line)
    return files.merge_csv_shards(spark, args.folder, args.file)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other settings come from spark-submit."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and args.output and not _accepts_output_dir(args.job):
        parser.error(f"{args.job} stores nothing of its own; use --save for its result")
    builder = SparkSession.builder.appName("formsift").config(
        "spark.ui.enabled", "false"
    )
    try:
        _execute(builder.getOrCreate(), args).show(args.show, truncate=False)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"formsift: {error}\n")
