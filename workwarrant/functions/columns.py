"""Column expressions shared by every rule.

Everything here returns a ``Column`` built from JVM-side functions, so rules
stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extract date of the landed data; the default as-of date of every rule.
DEFAULT_AS_OF = dt.date(2025, 9, 30)

# Verdicts, worst first.
VERDICT_ORDER = ["NOT_CLEARED", "SUPERVISION_REQUIRED", "CLEARED_EXPIRING", "CLEARED"]
# States that count as validly held today.
HELD_STATES = ["CURRENT", "EXPIRING"]
# States that block work.
BLOCKING_STATES = ["MISSING", "EXPIRED", "REVOKED", "OUT_OF_SCOPE"]


def as_date(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def clean_text(column: str | Column) -> Column:
    """Trim surrounding spaces; blank text becomes NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.nullif(F.trim(col), F.lit(""))


def in_force(start: Column, end: Column, day: Column) -> Column:
    """Half-open validity ``[start, end)`` with an open end when ``end`` is NULL."""
    return (start <= day) & (end.isNull() | (end > day))


def held_on(issued: Column, expires: Column, revoked: Column, day: Column) -> Column:
    """A holding is held on ``day``: issued by then, neither expired nor revoked."""
    return (
        (issued <= day)
        & (expires.isNull() | (expires > day))
        & (revoked.isNull() | (revoked > day))
    )


def verdict_rank(verdict: Column) -> Column:
    """0 for the worst verdict, 3 for CLEARED."""
    expr = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(VERDICT_ORDER))):
        expr = F.when(verdict == name, F.lit(rank)).otherwise(expr)
    return expr


def verdict_of_rank(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for pos, name in reversed(list(enumerate(VERDICT_ORDER))):
        expr = F.when(rank == pos, F.lit(name)).otherwise(expr)
    return expr


def pct(numerator: Column, denominator: Column, digits: int = 1, half_even: bool = False) -> Column:
    """``round(100 * n / d, digits)`` as double, exact decimal arithmetic, NULL when d is 0."""
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    ratio = num / F.nullif(denominator.cast("decimal(20,0)"), F.lit(0))
    rounded = F.bround(ratio, digits) if half_even else F.round(ratio, digits)
    return rounded.cast("double")


def first_match(cases: list[tuple[Column, Column]], default: Column) -> Column:
    """Ordered CASE: the first true condition wins."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")
