"""Command-line interface: ``python -m fieldlake JOB INPUT_DIR OUTPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from fieldlake.plans.registry import JOBS
from fieldlake.session import build_session
from fieldlake.sources.tables import Store, Table

# argparse settings for each job parameter type. Timestamps are required so that a scheduled run
# cannot accidentally use a default date.
_OPTIONS = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "bool": {"action": "store_true"},
    "datetime": {
        "type": datetime.fromisoformat,
        "required": True,
        "metavar": "INSTANT",
    },
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[datetime]": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "metavar": "INSTANT",
    },
    "Sender": {"type": resolve_name, "required": True, "metavar": "MODULE:FUNCTION"},
    "Clock": {"type": resolve_name, "metavar": "MODULE:FUNCTION"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and then compact any tables that need it, or compact a single stored table."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = spark or build_session(f"fieldlake {command}")
    if command == "compact":
        print("\n".join(Table(spark, options["table_dir"]).compact().superseded()))
        return
    store = Store(spark, options["output_dir"])
    if "output_dir" in inspect.signature(JOBS[command]).parameters:
        JOBS[command](spark, **options)
    else:
        del options["output_dir"]
        store.table(command).replace(JOBS[command](spark, **options))
    store.compact_crowded()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldlake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_arguments(job_parser, job)
    compact_parser = subparsers.add_parser(
        "compact",
        help="Fold a stored table's loads and print the folders no longer needed.",
    )
    compact_parser.add_argument("table_dir")
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    for name, parameter in inspect.signature(job).parameters.items():
        option = _OPTIONS.get(parameter.annotation.removesuffix(" | None"))
        if option is not None and not name.endswith("_dir"):
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option
            )
