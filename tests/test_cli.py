"""The command line lists every job and writes a job's result."""

import os
import tempfile

from conftest import sf_dir
from signoff.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"approval_readiness_report", "rejection_report", "management_chain", "approval_readiness_incremental"} <= names
    assert len(names) >= 70


def test_run_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    main(["run", "duplicate_accounts", sf_dir("sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() > 0
