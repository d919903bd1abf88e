"""Run one job: ``python -m tidepool JOB INPUT_FOLDER [--output PATH] [--show N]``.

The result is shown, or written as Parquet to ``--output``. Check jobs fail the run (exit code 1)
when a report row did not pass.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidepool.jobs import CHECK_JOBS, JOBS
from tidepool.operators.checks import CheckFailed, enforce


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidepool-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    try:
        if args.job in CHECK_JOBS:
            enforce(result)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    except CheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
