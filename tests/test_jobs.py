"""The job list and the command-line runner."""

from __future__ import annotations

import os

from tidepool import __main__ as cli
from tidepool.jobs import CHECK_JOBS, JOBS


def test_every_check_job_is_a_job():
    assert set(CHECK_JOBS) <= set(JOBS)


def test_runner_writes_a_result_and_fails_a_failed_check(spark, small, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["count_rows", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 4
    # The sample data holds files whose manifest counts are wrong, so this check fails the run.
    assert cli.main(["expect_file_counts", small]) == 1
    assert os.path.isdir(out)
