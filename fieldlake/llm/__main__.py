"""Command-line interface: ``python -m fieldlake.llm JOB INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fieldlake.llm.jobs import JOBS
from fieldlake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus job and write its output as Parquet to a new directory."""
    parser = argparse.ArgumentParser(prog="fieldlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument("input_dir")
        job_parser.add_argument("output_dir")
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = spark or build_session(f"fieldlake {options.job.__name__}")
    options.job(spark, options.input_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
