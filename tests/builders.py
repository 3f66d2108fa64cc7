"""Small hand-built change tables for rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from signoff.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 6, 1, 10, 0, 0)


def request(**kw):
    row = dict(
        pr_id="PR1", author_id="u1", author="Author One", summary="Change one",
        description="A description long enough", reason_for_review="Planned release",
        repository_name="repo1", environment="Production", impact="High", status="Finished",
        author_support_organization="GitHub_XYZ", author_support_group="Team1", change_class="Normal",
        is_fork=0, awaiting_approval="Yes", review_manager="Reviewer One", review_manager_id="rm1",
        template_name="Standard", submit_date_time=T0,
        scheduled_start_date_time=dt.datetime(2024, 6, 10, 9, 0, 0),
        scheduled_end_date_time=dt.datetime(2024, 6, 10, 11, 0, 0),
    )
    row.update(kw)
    return row


def rejected_request(**kw):
    base = dict(status="Rejection", submit_date_time=dt.datetime(2025, 6, 1, 10, 0, 0))
    base.update(kw)
    return request(**base)


def worker(worker_id, account, manager_worker_id=None, first_name=None, last_name=None):
    return dict(
        worker_id=worker_id, account=account, manager_worker_id=manager_worker_id,
        first_name=first_name or f"First{worker_id}", last_name=last_name if last_name is not None else f"Last{worker_id}",
        hire_date_time=dt.datetime(2020, 1, 1),
    )


BASE_WORKERS = [worker(1, "u1", 2), worker(2, "m1", None, "Mary", "Manager"), worker(3, "u2", 2)]


def ticket(pr_id="PR1", request_type="Software Component", relationship_type="Direct", related_id="T1"):
    return dict(pr_id=pr_id, related_id=related_id, request_type=request_type, relationship_type=relationship_type)


def document(**kw):
    row = dict(
        doc_id=1, pr_id="PR1", work_info_type="General", notes=None, attachment_1="NS", attachment_2="NS",
        attachment_3="NS", document_type="Work Info", submit_date_time=T0, notice=None, submitter=None,
    )
    row.update(kw)
    return row


def notice(doc_id=100, when=dt.datetime(2025, 6, 2, 9, 0, 0), text="Rejected: reason A", submitter="aa010101", **kw):
    return document(doc_id=doc_id, document_type="Rejection Notice", submit_date_time=when, notice=text,
                    submitter=submitter, **kw)


def task(task_id=1, task_name="Team Review", status="Closed", status_reason="Success", assignee_id="u2", parent_id="PR1"):
    return dict(task_id=task_id, parent_id=parent_id, task_name=task_name, status=status, status_reason=status_reason,
                assignee_id=assignee_id, closed_date_time=dt.datetime(2024, 6, 5, 12, 0, 0))


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)
