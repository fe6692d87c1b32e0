"""Run a corpus job from the command line: `python -m tallyhouse.llm <job> <folder> [options]`."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse import cli
from tallyhouse.llm import jobs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one of the corpus jobs and return the exit code."""
    parser = ArgumentParser(
        prog="tallyhouse.llm", description="Corpus preparation on Spark."
    )
    return cli.run_command(parser, cli.discover_jobs([jobs]), argv, spark)


if __name__ == "__main__":
    sys.exit(main())
