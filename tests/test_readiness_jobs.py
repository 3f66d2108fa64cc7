"""Approval readiness jobs on a few made-up requests, with results worked out by hand.

PR1 is complete. PR2 lacks everything and its author has records under two managers. PR3 is of medium
impact, so two checks are waived, and its two snapshots differ in a column that the report doesn't show.
PR4 isn't linked to a component.
"""

import os
import tempfile

import pytest

from builders import BASE_WORKERS, document, frame, request, task, ticket, worker
from signoff import runs

WINDOW = ("06/10/2024 09:00:00 AM", "06/10/2024 11:00:00 AM")
DONE, NONE = ("PRESENT",) * 7, ("MISSING",) * 7


@pytest.fixture(scope="module")
def folder(spark):
    evidence = [
        ("Work Instruction", "Run the release script on both nodes"), ("Backout Steps", "Restore the snapshot taken before the change"),
        ("Client Approval", "Approved by Client Reviewer today"), ("Proof of Completion", "done"),
    ]
    reviews = ["Team Review", "Senior Team Review", "Release co-driver"]
    tables = {
        "pull_requests": [
            request(pr_id="PR1"),
            request(pr_id="PR2", author_id="u9", description="short", repository_name="NS", author_support_organization="GitHubWorkers"),
            request(pr_id="PR3", impact="Medium"), request(pr_id="PR3", impact="Medium", template_name="Other"), request(pr_id="PR4"),
        ],
        "workers": [*BASE_WORKERS, worker(8, "u9", 2), worker(9, "U9", 3)],
        "related_tickets": [ticket(p) for p in ("PR1", "PR1", "PR2", "PR3")],
        "work_documents": [document(doc_id=k, work_info_type=t, notes=n) for k, (t, n) in enumerate(evidence)],
        "work_tasks": [task(k, name) for k, name in enumerate(reviews)],
    }
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def line(pr_id, author, manager, fields=("PRESENT",) * 4, checks=DONE, impact="High", org="GitHub_XYZ"):
    notes, review, repository, place = fields
    return (pr_id, impact, "Finished", "Yes", *WINDOW, author, manager, notes, "Team1", org, review, repository, *checks, place)


MEDIUM = ("MISSING", "MISSING", "NOT REQUIRED", "MISSING", "MISSING", "MISSING", "NOT REQUIRED")
POOR = ("MISSING", "PRESENT", "MISSING", "PRESENT")
REPORT = [
    line("PR1", "u1", "m1"),
    line("PR2", "u9", "m1", POOR, NONE, org="GitHubWorkers"), line("PR2", "u9", "u2", POOR, NONE, org="GitHubWorkers"),
    line("PR3", "u1", "m1", checks=MEDIUM, impact="Medium"), line("PR3", "u1", "m1", checks=MEDIUM, impact="Medium"),
]
WANTED = {
    "approval_readiness_report": REPORT,
    "approval_readiness_display": REPORT,
    "approval_readiness_incremental": REPORT,
    "approval_ready_requests": [("PR1", 1)],
    "approval_report_repeats": [("PR2", 2, 2, 0), ("PR3", 2, 1, 1)],
}


@pytest.mark.parametrize("job", sorted(WANTED))
def test_rows_worked_out_by_hand(spark, folder, job):
    assert sorted(map(tuple, getattr(runs, job)(spark, folder).collect()), key=str) == sorted(WANTED[job], key=str)


def test_gaps_count_the_report_rows(spark, folder):
    found = {tuple(r)[:3]: r["report_rows"] for r in runs.readiness_gap_summary(spark, folder).collect()}
    assert found["GitHub_XYZ", "Work Instruction", "PRESENT"] == 1 and found["GitHub_XYZ", "Work Instruction", "MISSING"] == 2
    assert found["GitHub_XYZ", "Co-Driver", "NOT REQUIRED"] == 2 and found["GitHubWorkers", "Repository", "MISSING"] == 2
    assert sum(found.values()) == len(REPORT) * 11


def test_history_dates_the_report(spark, folder):
    assert sorted(tuple(r)[1:] for r in runs.readiness_history_append(spark, folder).collect()) == sorted(REPORT)


def test_managers_answer_for_all_below_them(spark, folder):
    # Record 2 stands above PR1, both rows of PR3, and the two rows of PR2 by each of its author's two records.
    found = {tuple(r) for r in runs.readiness_by_management_chain(spark, folder).collect()}
    assert found == {(2, 7, 1), (3, 2, 0)}
