"""Expected-result SQL kept beside the jobs it describes.

Some jobs ship a ``<job>.sql`` file next to their module: a plain, row-by-row
statement of what the job returns, written for an embedded SQL engine over
the same tables registered as views under their names. The test suite runs
it to cross-check the distributed plan, which is written very differently.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("signoff.operators", "signoff.plans", "signoff.streaming", "signoff.sources")

# Stream jobs end equal to a batch job over the complete tables, so they share its statement.
SAME_AS: dict[str, str] = {
    "document_checklist_stream": "document_checklist",
    "task_checklist_stream": "task_checklist",
    "request_snapshot_stream_dedup": "distinct_request_snapshots",
}


def expected_sql(name: str) -> str | None:
    """The expected-result statement of job ``name``, or None when it has none."""
    name = SAME_AS.get(name, name)
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text()
    return None


def all_expected_sql() -> dict[str, str]:
    """Every expected-result statement in the package, by job name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    for job, same in SAME_AS.items():
        out[job] = out[same]
    return out
