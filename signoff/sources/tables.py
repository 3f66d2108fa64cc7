"""Fixed schemas of the change extracts and of their dated histories, and how to read them.

Every job reads its inputs through :func:`read_table`, which checks the stored
schema against the fixed one before any data is touched (Parquet footers only)
and fails on a missing column or a changed type. Only the declared columns are
selected, so Catalyst prunes everything else out of the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PULL_REQUESTS = _schema(
    ("pr_id", _S),
    ("author_id", _S),
    ("author", _S),
    ("summary", _S),
    ("description", _S),
    ("reason_for_review", _S),
    ("repository_name", _S),
    ("environment", _S),
    ("impact", _S),
    ("status", _S),
    ("author_support_organization", _S),
    ("author_support_group", _S),
    ("change_class", _S),
    ("is_fork", _I),
    ("awaiting_approval", _S),
    ("review_manager", _S),
    ("review_manager_id", _S),
    ("template_name", _S),
    ("submit_date_time", _TS),
    ("scheduled_start_date_time", _TS),
    ("scheduled_end_date_time", _TS),
)

WORKERS = _schema(
    ("worker_id", _L),
    ("account", _S),
    ("manager_worker_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("hire_date_time", _TS),
)

RELATED_TICKETS = _schema(
    ("pr_id", _S),
    ("related_id", _S),
    ("request_type", _S),
    ("relationship_type", _S),
)

WORK_DOCUMENTS = _schema(
    ("doc_id", _L),
    ("pr_id", _S),
    ("work_info_type", _S),
    ("notes", _S),
    ("attachment_1", _S),
    ("attachment_2", _S),
    ("attachment_3", _S),
    ("document_type", _S),
    ("submit_date_time", _TS),
    ("notice", _S),
    ("submitter", _S),
)

WORK_TASKS = _schema(
    ("task_id", _L),
    ("parent_id", _S),
    ("task_name", _S),
    ("status", _S),
    ("status_reason", _S),
    ("assignee_id", _S),
    ("closed_date_time", _TS),
)

# Dated histories: one row per extract of a request or task, the record as it stood at that time.
REQUEST_EXTRACTS = _schema(
    ("pr_id", _S), ("extract_id", _L), ("extract_date_time", _TS),
    *[(f.name, f.dataType) for f in PULL_REQUESTS.fields[1:]],
)
TASK_EXTRACTS = _schema(
    ("extract_id", _L), ("extract_date_time", _TS), *[(f.name, f.dataType) for f in WORK_TASKS.fields]
)

SCHEMAS: dict[str, T.StructType] = {
    "pull_requests": PULL_REQUESTS,
    "workers": WORKERS,
    "related_tickets": RELATED_TICKETS,
    "work_documents": WORK_DOCUMENTS,
    "work_tasks": WORK_TASKS,
    "request_extracts": REQUEST_EXTRACTS,
    "task_extracts": TASK_EXTRACTS,
}

# Key column of each table, used by profiling and orphan checks.
KEY_COLUMNS: dict[str, str] = {
    "pull_requests": "pr_id",
    "workers": "worker_id",
    "related_tickets": "pr_id",
    "work_documents": "pr_id",
    "work_tasks": "parent_id",
}

# The five change extracts; the histories are read by the jobs that need them.
TABLE_NAMES: tuple[str, ...] = tuple(KEY_COLUMNS)


class SchemaMismatch(ValueError):
    """An input lacks a required column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, label: str, columns=None) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type.

    ``columns`` limits the check (and the projection) to the columns a job needs.
    Returns ``df`` projected onto those columns in the fixed order.
    """
    wanted = [f for f in expected.fields if columns is None or f.name in columns]
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in wanted if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{label}: missing column(s) {missing}")
    wrong = [
        f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in wanted
        if actual[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{label}: " + "; ".join(wrong))
    return df.select(*[f.name for f in wanted])


def table_path(base: str, name: str) -> str:
    """Location of a table under a base folder: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str, columns=None) -> DataFrame:
    """Read one change table from a Parquet path, or from the catalog when ``source`` is a table name.

    The schema comes from the stored files and is validated against the fixed
    schema of ``name``; a missing column or another type raises
    :class:`SchemaMismatch`.
    """
    expected = SCHEMAS[name]
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return check_schema(df, expected, name, columns)


@dataclass(frozen=True)
class ChangeTables:
    """The five inputs of an audit run, as DataFrames."""

    pull_requests: DataFrame
    workers: DataFrame
    related_tickets: DataFrame
    work_documents: DataFrame
    work_tasks: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_change_tables(spark: SparkSession, base: str) -> ChangeTables:
    """Read and validate all five change tables from ``<base>/<name>.parquet``."""
    return ChangeTables(**{n: read_table(spark, table_path(base, n), n) for n in TABLE_NAMES})


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """Read and validate the named change tables from ``base``."""
    return [read_table(spark, table_path(base, n), n) for n in names]
