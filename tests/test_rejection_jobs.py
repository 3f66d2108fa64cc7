"""Rejection jobs on a few made-up requests, with results worked out by hand.

PR1 has two notices, the newer one counts. PR2 has two at the same instant. PR3's newest notice comes
from a reviewer who is not on the list. PR4 has none.
"""

import datetime as dt
import os
import tempfile

import pytest

from builders import BASE_WORKERS, frame, notice, rejected_request, task, ticket
from signoff import runs


def at(hour):
    return dt.datetime(2025, 6, 2, hour)


@pytest.fixture(scope="module")
def folder(spark):
    tables = {
        "pull_requests": [rejected_request(pr_id="PR1"), rejected_request(pr_id="PR2", author_id="U2"), rejected_request(pr_id="PR3"), rejected_request(pr_id="PR4")],
        "workers": BASE_WORKERS,
        "related_tickets": [ticket()],
        "work_tasks": [task()],
        "work_documents": [
            notice(1, at(9), "old", "aa010101"),
            notice(2, at(10), "new", "aa010101"),
            notice(3, at(9), "tie a", "aa010101", pr_id="PR2"),
            notice(4, at(9), "tie b", "bb020202", pr_id="PR2"),
            notice(5, at(9), "listed", "aa010101", pr_id="PR3"),
            notice(6, at(11), "unlisted", "zz999999", pr_id="PR3"),
        ],
    }
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def line(pr_id, author_id, text):
    window = ("06/10/2024 09:00:00 AM", "06/10/2024 11:00:00 AM")
    return (pr_id, "High", "Change one", "Author One", author_id, "Team1", "GitHub_XYZ", "Mary Manager", "m1", *window, text)


REPORT = [line("PR1", "u1", "new"), line("PR2", "U2", "tie a"), line("PR2", "U2", "tie b")]
KIND = "Rejection Notice"
ALLOWED = [("PR1", KIND, at(10), "new", "aa010101"), ("PR2", KIND, at(9), "tie a", "aa010101"), ("PR2", KIND, at(9), "tie b", "bb020202")]
WANTED = {
    "rejection_report": REPORT,
    "rejection_report_display": REPORT,
    "rejection_report_stream": REPORT,
    "rejections_by_manager": [("m1", "Mary Manager", 2, 3)],
    "monthly_rejections_by_org": [(dt.date(2025, 6, 1), "GitHub_XYZ", 4, 2, 3)],
    "rejections_missing_from_report": [("PR3", "latest_not_allowed", "zz999999"), ("PR4", "no_notice", None)],
    "latest_rejection_notice": [*ALLOWED, ("PR3", KIND, at(11), "unlisted", "zz999999")],
    "latest_allowed_notice": ALLOWED,
    "latest_notice_stream": ALLOWED,
    "notice_ties": [("PR2", 2, 2)],
    "audit_reports_run": [("approval_readiness", 0), ("rejection", 3)],
}


@pytest.mark.parametrize("job", sorted(WANTED))
def test_rows_worked_out_by_hand(spark, folder, job):
    assert sorted(map(tuple, getattr(runs, job)(spark, folder).collect()), key=str) == sorted(WANTED[job], key=str)
