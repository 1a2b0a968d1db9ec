"""The command-line runner lists and runs jobs."""

import os

from murmuration.__main__ import jobs, main


def test_runs_a_job_into_a_new_folder(spark, small_dir, scratch):
    assert main(["log_keyword_line_counts", small_dir, "--out", f"{scratch}/out"]) == 0
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r["needle"] for r in rows) == ["a", "b"]
    assert os.path.isdir(f"{scratch}/out")
