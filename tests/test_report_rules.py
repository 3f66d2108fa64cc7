"""Audit rules on hand-built rows: one change to a base case per test."""

import datetime as dt

import pytest

from builders import BASE_WORKERS, document, frame, notice, rejected_request, request, task, ticket, worker
from signoff.plans.reports import approval_readiness_report, rejection_report

CHECKS7 = ["work_instruction", "backout_steps", "client_approval", "proof_of_completion", "team_review",
           "senior_team_review", "co_driver"]


def approval(spark, requests=None, workers=None, tickets=None, documents=None, tasks=None):
    df = approval_readiness_report(
        frame(spark, "pull_requests", requests if requests is not None else [request()]),
        frame(spark, "workers", workers if workers is not None else BASE_WORKERS),
        frame(spark, "related_tickets", tickets if tickets is not None else [ticket()]),
        frame(spark, "work_documents", documents or []),
        frame(spark, "work_tasks", tasks or []),
    )
    return [r.asDict() for r in df.collect()]


def only(rows):
    assert len(rows) == 1, rows
    return rows[0]


def test_base_case_all_missing(spark):
    r = only(approval(spark))
    assert r["awaiting_approval"] == "Yes"
    assert all(r[c] == "MISSING" for c in CHECKS7)
    assert r["manager_id"] == "m1" and r["author_id"] == "u1"


def test_medium_impact_waives_client_approval_and_co_driver(spark):
    r = only(approval(spark, requests=[request(impact="Medium")]))
    assert r["client_approval"] == "NOT REQUIRED" and r["co_driver"] == "NOT REQUIRED"
    assert all(r[c] == "MISSING" for c in CHECKS7 if c not in ("client_approval", "co_driver"))


def test_evidence_beats_waiver(spark):
    docs = [document(doc_id=1, work_info_type="Client Approval", notes="Approved by Client Reviewer on Monday"),
            document(doc_id=2, work_info_type="General", notes="unrelated")]
    r = only(approval(spark, requests=[request(impact="Medium")], documents=docs))
    assert r["client_approval"] == "PRESENT"


@pytest.mark.parametrize("author", ["NS", None])
def test_unsupplied_author_falls_back_to_review_manager(spark, author):
    r = only(approval(spark, requests=[request(author_id=author)]))
    assert r["author_id"] == "rm1" and r["manager_id"] is None


def test_ns_author_manager_stays_masked(spark):
    workers = BASE_WORKERS + [worker(9, "ns", 2)]
    r = only(approval(spark, requests=[request(author_id="NS")], workers=workers))
    assert r["manager_id"] is None


def test_manager_lookup_ignores_case(spark):
    assert only(approval(spark, requests=[request(author_id="U1")]))["manager_id"] == "m1"


@pytest.mark.parametrize("text,expected", [("d" * 10, "MISSING"), ("d" * 11, "PRESENT"), (None, "MISSING"),
                                           (" " * 11, "PRESENT")])
def test_description_length(spark, text, expected):
    assert only(approval(spark, requests=[request(description=text)]))["notes"] == expected


@pytest.mark.parametrize("value,expected", [("NS", "MISSING"), (None, "MISSING"), ("", "PRESENT"), ("ns", "PRESENT")])
def test_required_field_sentinel_is_exact(spark, value, expected):
    r = only(approval(spark, requests=[request(repository_name=value, reason_for_review=value, environment=value)]))
    assert r["repository"] == r["change_review"] == r["location"] == expected


@pytest.mark.parametrize("length,expected", [(20, "MISSING"), (21, "PRESENT")])
def test_work_instruction_notes_length(spark, length, expected):
    docs = [document(work_info_type="Work Instruction", notes="n" * length)]
    assert only(approval(spark, documents=docs))["work_instruction"] == expected


def test_one_filled_attachment_is_enough(spark):
    docs = [document(work_info_type="Backout Steps", notes=None, attachment_1=None, attachment_2="NS",
                     attachment_3="c.pdf")]
    assert only(approval(spark, documents=docs))["backout_steps"] == "PRESENT"


def test_client_approval_ignores_attachments(spark):
    docs = [document(work_info_type="Client Approval", notes="see file", attachment_1="a.pdf")]
    assert only(approval(spark, documents=docs))["client_approval"] == "MISSING"


@pytest.mark.parametrize("notes,expected", [
    ("Example Default Language When Creating Proof of Completion", "MISSING"), (None, "MISSING"),
    ("", "PRESENT"), ("NS", "PRESENT"), ("Example Default Language When Creating Proof of Completion ", "PRESENT")])
def test_completion_proof_notes(spark, notes, expected):
    docs = [document(work_info_type="Proof of Completion", notes=notes)]
    assert only(approval(spark, documents=docs))["proof_of_completion"] == expected


def test_placeholder_proof_with_attachment_passes(spark):
    docs = [document(work_info_type="Proof of Completion",
                     notes="Example Default Language When Creating Proof of Completion", attachment_2="b.pdf")]
    assert only(approval(spark, documents=docs))["proof_of_completion"] == "PRESENT"


def test_senior_review_also_counts_as_team_review(spark):
    r = only(approval(spark, tasks=[task(task_name="Senior Team Review")]))
    assert r["team_review"] == "PRESENT" and r["senior_team_review"] == "PRESENT"


def test_one_task_must_meet_every_condition(spark):
    tasks = [task(1, status="Closed", status_reason="Failed"), task(2, status="Open", status_reason="Success")]
    assert only(approval(spark, tasks=tasks))["team_review"] == "MISSING"


def test_co_driver_needs_no_success_but_exact_case(spark):
    assert only(approval(spark, tasks=[task(task_name="Release co-driver", status_reason="Failed")]))["co_driver"] == "PRESENT"
    assert only(approval(spark, tasks=[task(task_name="Release Co-Driver")]))["co_driver"] == "MISSING"


@pytest.mark.parametrize("assignee,expected", [("u1", "MISSING"), ("U1", "PRESENT"), ("NS", "PRESENT"),
                                               (None, "MISSING")])
def test_independence_compares_raw_ids(spark, assignee, expected):
    assert only(approval(spark, tasks=[task(assignee_id=assignee)]))["team_review"] == expected


def test_self_review_plus_other_reviewer_passes(spark):
    tasks = [task(1, assignee_id="u1"), task(2, assignee_id="u2")]
    assert only(approval(spark, tasks=tasks))["team_review"] == "PRESENT"


def test_null_author_never_has_an_independent_reviewer(spark):
    assert only(approval(spark, requests=[request(author_id=None)], tasks=[task()]))["team_review"] == "MISSING"


@pytest.mark.parametrize("tickets,rows", [([], 0), ([ticket(relationship_type="Indirect")], 0),
                                          ([ticket(related_id=f"T{i}") for i in range(3)], 1),
                                          ([ticket(request_type="software component")], 0)])
def test_ticket_link_is_a_semi_join(spark, tickets, rows):
    assert len(approval(spark, tickets=tickets)) == rows


def test_repeated_request_rows(spark):
    assert len(approval(spark, requests=[request(), request()])) == 1
    rows = approval(spark, requests=[request(), request(template_name="Alternate")])
    assert len(rows) == 2 and rows[0] == rows[1]


def test_duplicate_accounts(spark):
    same = BASE_WORKERS + [worker(11, "U1", 2)]
    assert len(approval(spark, workers=same)) == 1
    other = BASE_WORKERS + [worker(12, "u1", 13), worker(13, "m2")]
    assert sorted(r["manager_id"] for r in approval(spark, workers=other)) == ["m1", "m2"]


@pytest.mark.parametrize("group,rows", [("Clientops_ABC_", 0), ("Clientops_ABC_DEU", 1), (None, 0)])
def test_group_exclusion_is_exact(spark, group, rows):
    assert len(approval(spark, requests=[request(author_support_group=group)])) == rows


@pytest.mark.parametrize("when,rows", [(dt.datetime(2024, 1, 1, 0, 0, 0), 0), (dt.datetime(2024, 1, 1, 0, 0, 1), 1)])
def test_cutoff_is_strict(spark, when, rows):
    assert len(approval(spark, requests=[request(submit_date_time=when)])) == rows


def test_children_repeated_change_nothing(spark):
    docs = [document(work_info_type="Work Instruction", notes="n" * 25)]
    tasks = [task()]
    once = approval(spark, documents=docs, tasks=tasks)
    twice = approval(spark, documents=docs * 2, tasks=tasks * 2, tickets=[ticket()] * 2)
    assert once == twice


# Rejection report


def rejections(spark, requests=None, workers=None, documents=None):
    df = rejection_report(
        frame(spark, "pull_requests", requests if requests is not None else [rejected_request()]),
        frame(spark, "workers", workers if workers is not None else BASE_WORKERS),
        frame(spark, "work_documents", documents if documents is not None else [notice()]),
    )
    return [r.asDict() for r in df.collect()]


def test_rejection_base_case(spark):
    r = only(rejections(spark))
    assert r["rejection_notice"] == "Rejected: reason A"
    assert r["manager_id"] == "m1" and r["hr_manager"] == "Mary Manager"


def test_no_notice_no_row(spark):
    assert rejections(spark, documents=[]) == []


def test_newer_notice_wins(spark):
    docs = [notice(), notice(101, dt.datetime(2025, 6, 3), "Rejected: reason B", "bb020202")]
    assert only(rejections(spark, documents=docs))["rejection_notice"] == "Rejected: reason B"


def test_tied_notices_both_kept(spark):
    docs = [notice(), notice(101, text="Rejected: reason C", submitter="cc030303")]
    assert sorted(r["rejection_notice"] for r in rejections(spark, documents=docs)) == [
        "Rejected: reason A", "Rejected: reason C"]


def test_untimed_notice_never_latest(spark):
    assert rejections(spark, documents=[notice(when=None)]) == []


def test_newer_other_document_changes_nothing(spark):
    docs = [notice(), document(doc_id=5, document_type="Comment", submit_date_time=dt.datetime(2025, 7, 1))]
    assert only(rejections(spark, documents=docs))["rejection_notice"] == "Rejected: reason A"


def test_newer_unlisted_reviewer_removes_request(spark):
    docs = [notice(), notice(101, dt.datetime(2025, 6, 3), "Rejected: reason Z", "zz999999")]
    assert rejections(spark, documents=docs) == []


def test_rejection_rows_repeat(spark):
    assert len(rejections(spark, requests=[rejected_request(), rejected_request()])) == 2
    assert len(rejections(spark, workers=BASE_WORKERS + [worker(11, "U1", 2)])) == 2


@pytest.mark.parametrize("change", [dict(author_id=None), dict(author_support_group=None),
                                    dict(status="Rejection "), dict(author_id="aa000001")])
def test_rejection_scope_drops(spark, change):
    assert rejections(spark, requests=[rejected_request(**change)]) == []


def test_unknown_author_keeps_row_without_manager(spark):
    r = only(rejections(spark, requests=[rejected_request(author_id="zz1")]))
    assert r["hr_manager"] is None and r["manager_id"] is None


def test_ns_author_finds_ns_account(spark):
    r = only(rejections(spark, requests=[rejected_request(author_id="NS")], workers=BASE_WORKERS + [worker(9, "ns", 2)]))
    assert r["author_id"] == "NS" and r["manager_id"] == "m1"


def test_manager_name_null_when_part_missing(spark):
    workers = [worker(1, "u1", 2), dict(worker(2, "m1"), last_name=None)]
    r = only(rejections(spark, workers=workers))
    assert r["hr_manager"] is None and r["manager_id"] == "m1"


def test_rejections_ordered_by_start_nulls_last(spark):
    reqs = [rejected_request(pr_id="PR1", scheduled_start_date_time=dt.datetime(2026, 1, 2)),
            rejected_request(pr_id="PR2", scheduled_start_date_time=None),
            rejected_request(pr_id="PR3", scheduled_start_date_time=dt.datetime(2025, 12, 31))]
    docs = [notice(100 + i, pr_id=p) for i, p in enumerate(["PR1", "PR2", "PR3"])]
    assert [r["pr_id"] for r in rejections(spark, requests=reqs, documents=docs)] == ["PR3", "PR1", "PR2"]


@pytest.mark.parametrize("start,text", [(dt.datetime(2025, 3, 4, 0, 5, 6), "03/04/2025 12:05:06 AM"),
                                        (dt.datetime(2025, 3, 4, 12, 0, 0), "03/04/2025 12:00:00 PM"),
                                        (dt.datetime(2025, 3, 9, 2, 30, 0), "03/09/2025 02:30:00 AM")])
def test_schedule_text(spark, start, text):
    r = only(rejections(spark, requests=[rejected_request(scheduled_start_date_time=start)]))
    assert r["scheduled_start_date"] == text


def test_older_notice_changes_nothing(spark):
    docs = [notice(), notice(101, dt.datetime(2025, 5, 1), "Rejected: old", "bb020202")]
    assert only(rejections(spark, documents=docs))["rejection_notice"] == "Rejected: reason A"


def test_display_headers(spark):
    from conftest import sf_dir
    from signoff import runs

    cols = runs.approval_readiness_display(spark, sf_dir("sf0.001")).columns
    assert cols[0] == "PR ID" and "Co-Driver" in cols and len(cols) == 21
    cols = runs.rejection_report_display(spark, sf_dir("sf0.001")).columns
    assert cols[7] == "HR Manager" and cols[-1] == "Rejection Notice"


def test_report_jobs_write_their_tables(spark):
    from conftest import sf_dir
    from signoff import runs
    from signoff.plans import jobs

    base = sf_dir("sf0.001")
    approval = runs.approval_readiness_report(spark, base)
    path = runs.report_table_path(spark, "approval_readiness_report", base)
    written = jobs.published(spark, path, "report", approval.schema)
    assert approval.count() == written.count() > 0
    rejections = runs.rejection_report(spark, base)
    written = jobs.published(spark, runs.report_table_path(spark, "rejection_report", base), "report", rejections.schema)
    from collections import Counter

    assert Counter(map(tuple, rejections.collect())) == Counter(map(tuple, written.collect()))


def test_rejection_job_delivers_rows_in_start_order(spark):
    from conftest import sf_dir
    from signoff import runs

    starts = [r["scheduled_start_date"] for r in runs.rejection_report(spark, sf_dir("sf0.1")).collect()]
    keys = [dt.datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p") if s is not None else dt.datetime.max for s in starts]
    assert len(keys) > 100 and keys == sorted(keys)


def test_self_managed_requests(spark):
    from signoff.operators.checks import self_managed_requests

    requests = [
        request(pr_id="PR1", author_id="u1", review_manager_id="u1"),
        request(pr_id="PR1", author_id="u1", review_manager_id="u1", awaiting_approval="No"),
        request(pr_id="PR2", author_id="U2", review_manager_id="u2", awaiting_approval="No"),
        request(pr_id="PR3", author_id="u3", review_manager_id="u3"),
        request(pr_id="PR4", author_id="NS", review_manager_id="NS"),
        request(pr_id="PR5", author_id=None, review_manager_id=None),
        request(pr_id="PR6", author_id="u6 ", review_manager_id="u6"),
        request(pr_id="PR7", author_id="u7", review_manager_id="rm7"),
    ]
    tickets = [ticket(pr_id="PR1"), ticket(pr_id="PR1", related_id="T2"), ticket(pr_id="PR2")]
    got = {
        (r["pr_id"], r["author_id"], r["review_manager_id"], r["match"], r["in_approval_scope"])
        for r in self_managed_requests(frame(spark, "pull_requests", requests), frame(spark, "related_tickets", tickets)).collect()
    }
    assert got == {
        ("PR1", "u1", "u1", "EXACT", True),
        ("PR2", "U2", "u2", "CASE_ONLY", False),
        ("PR3", "u3", "u3", "EXACT", False),
    }
