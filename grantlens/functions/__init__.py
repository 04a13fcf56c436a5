"""Column expressions shared by the operators: the date rule, cutoffs and display text."""

from grantlens.functions.dates import (
    date_after,
    date_on_or_before,
    day_literal,
    days_between,
    parse_date,
    parse_date_columns,
)
from grantlens.functions.text import coverage_text, render_text

__all__ = [
    "coverage_text",
    "date_after",
    "date_on_or_before",
    "day_literal",
    "days_between",
    "parse_date",
    "parse_date_columns",
    "render_text",
]
