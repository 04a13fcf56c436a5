"""The date rule and date cutoffs.

Source systems export dates as text.  A text denotes a date when its first ten
characters are a real calendar date written ``yyyy-MM-dd``; otherwise (empty, ``N/A``,
``31/12/2025``, ``2025-02-30``, ...) it denotes none.  A trailing time of day is
ignored.  Parsing never fails the job: a text that is no date yields NULL.
"""

from __future__ import annotations

import datetime as _dt
from typing import Union

from pyspark.sql import Column, DataFrame, functions as F

DateLike = Union[str, _dt.date]


def as_date(value: DateLike) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def day_literal(value: DateLike) -> Column:
    """A DATE literal; Catalyst folds it into the plan."""
    return F.lit(as_date(value))


# Shape of a date text's first ten characters: four-digit year, two-digit month and day.
DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(col: Union[str, Column]) -> Column:
    """The date rule: first ten characters as a ``yyyy-MM-dd`` date, else NULL.

    The shape test keeps the lenient string-to-date cast from accepting one-digit
    months or days; the cast then rejects impossible dates (``2025-02-30``) with
    NULL.  Both run in generated code, without a date formatter per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(DATE_SHAPE), head.try_cast("date"))


def parse_date_columns(df: DataFrame, columns) -> DataFrame:
    """Replace each named text column by its parsed DATE, keeping column order."""
    cols = set(columns)
    return df.select(*[parse_date(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def date_on_or_before(text_col: str, day: DateLike) -> Column:
    """``parse_date(text_col) <= day``, with a plain string bound first.

    Whenever the first ten characters are a real date on or before ``day`` the whole
    text sorts below the ISO text of the next day, so ``text < next_day`` is a
    necessary condition that the Parquet reader can use for row-group skipping.
    """
    next_day = (as_date(day) + _dt.timedelta(days=1)).isoformat()
    return (F.col(text_col) < F.lit(next_day)) & (parse_date(text_col) <= day_literal(day))


def date_after(text_col: str, day: DateLike) -> Column:
    """``parse_date(text_col) > day``, with the pushable bound ``text >= next_day``."""
    next_day = (as_date(day) + _dt.timedelta(days=1)).isoformat()
    return (F.col(text_col) >= F.lit(next_day)) & (parse_date(text_col) > day_literal(day))


def days_between(later: Union[str, Column], earlier: Union[str, Column]) -> Column:
    """Whole days from ``earlier`` to ``later`` as BIGINT."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b).cast("bigint")


def cutoff_day(as_of: DateLike, days: int) -> _dt.date:
    """The last day that is at least ``days`` before ``as_of``."""
    return as_date(as_of) - _dt.timedelta(days=int(days))
