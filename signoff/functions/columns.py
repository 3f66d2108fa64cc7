"""Column expressions shared by the audit jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM. Comparisons keep SQL three-valued logic on purpose:
``col != 'NS'`` is NULL for a NULL value, and ``F.when`` treats NULL as false,
so NULL and the sentinel both count as missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from signoff.policy import MISSING, NOT_REQUIRED, NOT_SUPPLIED, PRESENT

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_all(values_by_col: Mapping[str, object]) -> Column:
    """Conjunction of exact equality tests; a NULL value fails its test."""
    cond = F.lit(True)
    for name, value in values_by_col.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def is_allowed(c: ColumnOrName, values: Sequence[object]) -> Column:
    """Exact allow-list test (``IN``); NULL never passes."""
    return _col(c).isin(list(values))


def is_not_excluded(c: ColumnOrName, values: Sequence[object]) -> Column:
    """Exact deny-list test (``NOT IN``). NULL is dropped too, as in SQL."""
    return ~_col(c).isin(list(values))


def is_after(c: ColumnOrName, cutoff) -> Column:
    """Strict lower time bound; a value equal to the cutoff is out."""
    return _col(c) > F.lit(cutoff)


def matches_pattern(c: ColumnOrName, pattern: str) -> Column:
    """SQL ``LIKE`` match; case-sensitive, ``%`` and ``_`` as wildcards."""
    return _col(c).like(pattern)


def is_supplied(c: ColumnOrName, sentinel: str = NOT_SUPPLIED) -> Column:
    """True when the value is neither NULL nor exactly the sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(sentinel))


def status_of(cond: Column) -> Column:
    """``PRESENT`` when the condition is true, else ``MISSING`` (NULL counts as false)."""
    return F.when(cond, F.lit(PRESENT)).otherwise(F.lit(MISSING))


def field_presence(c: ColumnOrName, sentinel: str = NOT_SUPPLIED) -> Column:
    """``PRESENT`` unless the value is NULL or exactly the sentinel ('' and 'ns' are present)."""
    return status_of(_col(c) != F.lit(sentinel))


def text_presence(c: ColumnOrName, longer_than: int) -> Column:
    """``PRESENT`` when the text has more than ``longer_than`` characters, untrimmed."""
    return status_of(text_length(c) > F.lit(longer_than))


def any_attachment(cols: Iterable[ColumnOrName], sentinel: str = NOT_SUPPLIED) -> Column:
    """True when at least one attachment slot holds a file (not NULL, not the sentinel)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_supplied(c, sentinel)
    return cond


def filled_slots(cols: Iterable[ColumnOrName], sentinel: str = NOT_SUPPLIED) -> Column:
    """Number of attachment slots that hold a file."""
    total = F.lit(0)
    for c in cols:
        total = total + is_supplied(c, sentinel).cast("int")
    return total


def non_placeholder(c: ColumnOrName, placeholder: str) -> Column:
    """Text is present and not exactly the template's default wording."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(placeholder))


def effective_owner(
    primary: ColumnOrName, fallback: ColumnOrName, sentinel: str = NOT_SUPPLIED
) -> Column:
    """The primary ID when supplied, else the fallback as it stands (even if NULL or the sentinel)."""
    return F.when(_col(primary) != F.lit(sentinel), _col(primary)).otherwise(_col(fallback))


def mask_unless_supplied(
    value: ColumnOrName, guard: ColumnOrName, sentinel: str = NOT_SUPPLIED
) -> Column:
    """The value when the guard is supplied, else NULL."""
    return F.when(_col(guard) != F.lit(sentinel), _col(value))


def waivable_status(satisfied: Column, waived: Column) -> Column:
    """Three-way check result: evidence wins, then the waiver, else missing."""
    return (
        F.when(satisfied, F.lit(PRESENT))
        .when(waived, F.lit(NOT_REQUIRED))
        .otherwise(F.lit(MISSING))
    )


def normalize_account(c: ColumnOrName) -> Column:
    """Upper-cased account used for case-insensitive directory lookups (blanks kept)."""
    return F.upper(_col(c))


def text_length(c: ColumnOrName) -> Column:
    """Length in characters (code points), nothing trimmed."""
    return F.char_length(_col(c))


def display_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def format_timestamp(c: ColumnOrName) -> Column:
    """Render a zoneless timestamp as ``MM/dd/yyyy hh:mm:ss AM``.

    Fields are read from the stored wall-clock value, so the result never
    depends on the session time zone (no daylight-saving shifts). NULL stays NULL.
    """
    c = _col(c)
    hour = F.hour(c)
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    meridiem = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    text = F.format_string(
        "%02d/%02d/%04d %02d:%02d:%02d %s",
        F.month(c),
        F.dayofmonth(c),
        F.year(c),
        hour12,
        F.minute(c),
        F.second(c),
        meridiem,
    )
    return F.when(c.isNotNull(), text)


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text into a date."""
    return F.to_date(_col(c), fmt)


def case_label(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the first branch whose condition is true wins; no default gives NULL."""
    expr = None
    for cond, value in branches:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    if expr is None:
        return F.lit(default)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_start(c: ColumnOrName) -> Column:
    """Start of the clock hour of a zone-free timestamp, still zone-free.

    Built from the value's own fields: ``date_trunc`` would return a zoned
    timestamp, and round-trip through the session time zone.
    """
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def collapse_white_space(c: ColumnOrName) -> Column:
    """Drop leading Unicode white space and turn every run of it into one space."""
    c = _col(c)
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+", ""), r"(?U)\s+", " ")


def strip_white_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
