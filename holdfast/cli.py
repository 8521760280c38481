"""Command-line interface: `holdfast JOB DATA_DIR [options]`. A job's keyword-only arguments become its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.jobs import Job, discover_jobs
from holdfast.operators.landing import HEADER_FAULTS
from holdfast.session import build_session

_FAILURE_STATUSES = ("fail", "failed", *HEADER_FAULTS)
_MAX_DISPLAY_ROWS = 20
_MAX_COLUMN_WIDTH = 40


def _add_options(job_parser: argparse.ArgumentParser, job: Job) -> None:
    for name, default in (inspect.getfullargspec(job).kwonlydefaults or {}).items():
        flag = "--" + name.replace("_", "-")
        if isinstance(default, bool):
            job_parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            job_parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            arg_type = str if default is None else type(default)
            job_parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer churn and retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)
    return parser


def _has_failed_status(df: DataFrame) -> bool:
    return (
        "status" in df.columns
        and not df.filter(col("status").isin(*_FAILURE_STATUSES)).isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. Return exit code 1 if it reports a failed data check."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)

    spark = build_session()
    result_df = job(spark, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.parquet(output_dir)
    result_df.show(_MAX_DISPLAY_ROWS, truncate=_MAX_COLUMN_WIDTH)
    return int(_has_failed_status(result_df))
