"""Audit policy as plain data.

Every literal the two audit reports depend on lives here, so a team can run
the same jobs against another organisation's vocabulary by passing a
different policy object. The defaults are the values of the original audit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Source-system sentinel meaning "not supplied"; it sits beside real NULLs.
NOT_SUPPLIED = "NS"

# Check statuses. Their alphabetical order is also their precedence:
# PRESENT > NOT REQUIRED > MISSING.
PRESENT = "PRESENT"
MISSING = "MISSING"
NOT_REQUIRED = "NOT REQUIRED"


@dataclass(frozen=True)
class DocumentRules:
    """Which work documents count as evidence, and how."""

    work_instruction_type: str = "Work Instruction"
    backout_steps_type: str = "Backout Steps"
    client_approval_type: str = "Client Approval"
    completion_proof_type: str = "Proof of Completion"
    # Notes must be strictly longer than this many characters.
    min_notes_exclusive: int = 20
    client_approval_prefix: str = "Approved by Client Reviewer"
    proof_placeholder: str = "Example Default Language When Creating Proof of Completion"
    attachment_columns: tuple[str, ...] = ("attachment_1", "attachment_2", "attachment_3")
    # Impact level for which client approval and co-driver are waived.
    waived_impact: str = "Medium"
    sentinel: str = NOT_SUPPLIED


@dataclass(frozen=True)
class TaskRules:
    """Which review tasks count as independent reviews."""

    team_review_suffix: str = "Team Review"
    senior_review_name: str = "Senior Team Review"
    co_driver_suffix: str = "co-driver"
    closed_status: str = "Closed"
    success_reason: str = "Success"
    waived_impact: str = "Medium"


@dataclass(frozen=True)
class ApprovalPolicy:
    """Scope and checks of the approval readiness audit."""

    status: str = "Finished"
    submitted_after: dt.datetime = dt.datetime(2024, 1, 1)
    is_fork: int = 0
    impacts: tuple[str, ...] = ("Medium", "High")
    organisations: tuple[str, ...] = ("GitHub_XYZ", "BS_GitHubWorkers", "GitHubWorkers")
    excluded_groups: tuple[str, ...] = ("Clientops_ABC_",)
    change_class: str = "Normal"
    awaiting_approval: str = "Yes"
    link_request_type: str = "Software Component"
    link_relationship_type: str = "Direct"
    # Descriptions must be strictly longer than this many characters.
    min_description_exclusive: int = 10
    sentinel: str = NOT_SUPPLIED
    documents: DocumentRules = field(default_factory=DocumentRules)
    tasks: TaskRules = field(default_factory=TaskRules)


@dataclass(frozen=True)
class RejectionPolicy:
    """Scope of the rejection report."""

    status: str = "Rejection"
    organisations: tuple[str, ...] = (
        "GitHub_XYZ",
        "BS_GitHubWorkers",
        "GitHubWorkers",
        "ClientWorkers",
        "CommunityWorkers",
    )
    excluded_groups: tuple[str, ...] = ("Total_Automation", "Clientops_ABC_DEU")
    excluded_authors: tuple[str, ...] = ("aa000001", "bb000002", "cc000003")
    submitted_after: dt.datetime = dt.datetime(2025, 1, 1)
    notice_type: str = "Rejection Notice"
    # Reviewers whose rejection notices the report accepts.
    allowed_submitters: tuple[str, ...] = (
        "aa010101",
        "bb020202",
        "cc030303",
        "dd040404",
        "ee050505",
        "ff060606",
        "gg070707",
        "hh080808",
        "ii090909",
    )


APPROVAL = ApprovalPolicy()
REJECTION = RejectionPolicy()
