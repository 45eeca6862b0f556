"""Column expressions shared by the operators.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.  Rolling helpers mirror a "full window"
rule: a rolling statistic over ``n`` rows is NULL unless all ``n`` input
values are present.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def by_ticker(order: str = "date", key: str = "ticker") -> WindowSpec:
    """Per-ticker window in date order; a ticker's history is bounded by its trading days."""
    return Window.partitionBy(key).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """Frame of the last ``n`` rows including the current one."""
    return w.rowsBetween(1 - n, 0)


def roll(fn, x: str | Column, n: int, w: WindowSpec) -> Column:
    """``fn`` over the last ``n`` rows, NULL unless all ``n`` values are non-null."""
    frame = trailing(w, n)
    x = col(x)
    return F.when(F.count(x).over(frame) == n, fn(x).over(frame))


def nan_to_null(x: str | Column) -> Column:
    x = col(x)
    return F.when(~F.isnan(x), x)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def ffill(x: str | Column, w: WindowSpec) -> Column:
    """Last non-null value at or before the current row."""
    return F.last(col(x), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0))


def pct_change(x: str | Column, n: int, w: WindowSpec, filled: Column | None = None) -> Column:
    """x / x(n rows earlier) - 1 on a forward-filled input; zero denominators give NULL.

    ``filled`` may carry an already forward-filled expression so that several
    windows share it.
    """
    v = filled if filled is not None else ffill(x, w)
    return safe_div(v, F.lag(v, n).over(w)) - F.lit(1.0)


def diff(x: str | Column, n: int, w: WindowSpec) -> Column:
    """x minus its value n rows earlier, on raw values."""
    x = col(x)
    return x - F.lag(x, n).over(w)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (a NULL condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def zscore(x: str | Column, n: int, w: WindowSpec, eps: float = 1e-6) -> Column:
    """(x - mean) / (sample std + eps) over full n-row frames."""
    x = col(x)
    return (x - roll(F.avg, x, n, w)) / (roll(F.stddev_samp, x, n, w) + F.lit(eps))


def utc_timestamp(text: str) -> Column:
    """A literal instant written as ``YYYY-MM-DD[ HH:MM:SS]`` in UTC, independent of the session zone."""
    if len(text) == 10:
        text = text + " 00:00:00"
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def date_lit(text: str) -> Column:
    return F.to_date(F.lit(text), "yyyy-MM-dd")


def leading_date(text_col: str | Column) -> Column:
    """The calendar date written in the first ten characters (``YYYY-MM-DD``) of a text column.

    The date is read before any time-zone conversion; malformed text gives NULL.
    """
    head = F.substring(col(text_col), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
