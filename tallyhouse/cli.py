"""Run any job from the command line: `python -m tallyhouse <job> <data location> [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.demand import Months
from tallyhouse.operators.inference import TypeRules
from tallyhouse.plans import (
    customers,
    discovery,
    forecasts,
    incremental,
    loads,
    quality,
    recommendations,
    sales,
    validation,
)
from tallyhouse.runtime.files import Files
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.schema import Schema

JobFunction = Callable[..., DataFrame]

_JOB_PARAMETERS = ["spark", "data_dir"]
_JOB_MODULES = (
    discovery,
    validation,
    loads,
    quality,
    sales,
    customers,
    forecasts,
    recommendations,
    incremental,
)

# argparse settings by parameter type. Unlisted types are parsed as plain strings.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Months: {"type": Months.parse, "metavar": "YYYY-MM:YYYY-MM"},
    Schema: {"metavar": "SCHEMA.json"},
    TypeRules: {"type": lambda text: TypeRules(**json.loads(text)), "metavar": "JSON"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    tuple[str, ...]: {"nargs": "*"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, JobFunction]:
    """Return the public `(spark, data_dir)` functions by name, searching `plans` by default."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one of the retail jobs."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail analytics on Spark."
    )
    return run_command(parser, discover_jobs(), argv, spark)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, JobFunction],
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> int:
    """Run the job selected by `argv`, show or write its result, and return the exit code."""
    _add_subcommands(parser, jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = spark or build_session()
    if "schema" in options:
        options["schema"] = Schema.from_json(Files(spark).read_text(options["schema"]))
    try:
        result_df = job(spark, **options)
    except TallyhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and inspect.getfullargspec(member).args == _JOB_PARAMETERS
    )


def _add_subcommands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, JobFunction]
) -> None:
    """Add one subcommand per job, with an option for each keyword-only parameter."""
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="where the input lies")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.getfullargspec(job).kwonlyargs:
            option_kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(type_hints[parameter], {})
            flag = "--" + parameter.replace("_", "-")
            subparser.add_argument(flag, default=argparse.SUPPRESS, **option_kwargs)
