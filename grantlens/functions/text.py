"""Display text for the review: coverage statements and rendered cell values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def coverage_text(covered: str, total: str) -> Column:
    """``k / n employees (p%)`` with ``p = (k / n) * 100`` printed with one decimal.

    ``format_number`` rounds the exact binary value half-to-even, the same rule as
    Python's ``round(x, 1)``; the percentage never reaches 1,000 so no grouping
    separator appears.
    """
    k = F.col(covered)
    n = F.col(total)
    pct = (k.cast("double") / n.cast("double")) * F.lit(100.0)
    return F.concat(k.cast("string"), F.lit(" / "), n.cast("string"), F.lit(" employees ("),
                     F.format_number(pct, 1), F.lit("%)"))


def render_text(col: str, data_type: T.DataType) -> Column:
    """A cell value as the report renders it: NULL and numeric 0 are empty, integers in
    decimal, dates as ``yyyy-MM-dd``, strings unchanged."""
    c = F.col(col)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))
    if isinstance(data_type, T.DateType):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    if isinstance(data_type, T.BooleanType):
        return F.when(c.isNull() | ~c, F.lit("")).otherwise(F.lit("True"))
    return F.coalesce(c.cast("string"), F.lit(""))
