"""Column expressions for the subscriber model.

They stay inside Spark's code-generated expression tree, so each job's projection and filters run
in whole-stage codegen next to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(text: str) -> Column:
    """A zone-less timestamp literal; unlike a Python datetime it never becomes a zoned timestamp."""
    return F.lit(text).cast("timestamp_ntz")


# A missing update time is read as the start of 1970, zone-less.
DEFAULT_UPDATE_TS = "1970-01-01 00:00:00"

# Tie-break columns of subscriber versions, in the order they are compared.
ORDER_COLUMNS = ["name", "mob", "email", "add_id", "active_flag", "prepaid_plan_id",
                 "postpaid_plan_id"]


def effective_time(col: str | Column = "sys_upd_date") -> Column:
    """Version time: the update time, or 1970-01-01 00:00:00 when it is missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, ts_literal(DEFAULT_UPDATE_TS))


def norm_text(col: str | Column) -> Column:
    """Text with leading and trailing spaces removed and letters lower-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def open_status(col: str | Column = "status") -> Column:
    """True for an unresolved complaint status ('open' or 'checking', any case or padding)."""
    return norm_text(col).isin("open", "checking")


def is_no_plan_text(col: str | Column) -> Column:
    """True for the text 'null' (any case) used by the source for 'no plan'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) == F.lit("null")


def charge(pre: str = "pre_amount", pos: str = "pos_amount") -> Column:
    """The list price the revenue rule charges: prepaid if priced, else postpaid, else 0."""
    return F.coalesce(F.col(pre), F.col(pos), F.lit(0).cast("decimal(10,0)"))


def desc_nulls_last(cols: Iterable[str | Column]) -> list[Column]:
    """Greatest first, NULL lowest."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def asc_nulls_first(cols: Iterable[str | Column]) -> list[Column]:
    """Smallest first, NULL lowest."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def blank_to_null(c: Column) -> Column:
    """Empty or all-space text becomes NULL."""
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


_BIGINT_TEXT = r"^[+-]?[0-9]+\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def conformed_bigint(raw: Column) -> Column:
    """Trimmed text of an optional sign and digits within the bigint range, as bigint; else NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(_BIGINT_TEXT), t.try_cast("bigint"))


def conformed_timestamp(raw: Column) -> Column:
    """Trimmed 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' (space or 'T') of a real calendar time; else NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(_TIMESTAMP_TEXT),
                  F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def whole_days_between(later: Column, earlier: Column) -> Column:
    """floor((later - earlier) / 1 day) for zone-less timestamps."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as double."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL."""
    return ~a.eqNullSafe(b)
