"""The six sections of the access review as the report shows them, and the column
widths a fixed-width rendering of those sections needs.

Sections reuse the audits unchanged and only rename, drop or reorder columns.  Each
section carries its display headers, used when the section is written.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

from pyspark.sql import DataFrame, functions as F

from grantlens.config import AS_OF, DORMANT_DAYS, EXEMPT_DEPARTMENTS, ROLE_THRESHOLD
from grantlens.functions.text import render_text
from grantlens.model import AccessTables
from grantlens.operators.audits import (
    dormant_access_rows,
    leaver_access_rows,
    mover_access_rows,
    unused_applications_rows,
)
from grantlens.operators.roles import mine_roles
from grantlens.operators.summary import risk_summary

# Width rule of the rendered report: the longest value plus padding, never narrower
# than the minimum.
WIDTH_PADDING = 4
MIN_WIDTH = 12


def report_summary(t: AccessTables, known: dict | None = None) -> DataFrame:
    """The six review counts in position order, without the position.  ``known`` passes
    counts already computed (see :func:`risk_summary`)."""
    return (risk_summary(t, AS_OF, DORMANT_DAYS, EXEMPT_DEPARTMENTS, known)
            .select("metric", F.col("value").alias("count_value"), "risk_level", "description"))


def report_leavers(t: AccessTables) -> DataFrame:
    """Leaver assignments without the grant date, latest leave date first."""
    return (leaver_access_rows(t)
            .select("employee_id", F.col("employee_name").alias("name"), "department", "leave_date",
                    "app_name", "entitlement_name", "last_used_date")
            .orderBy(F.desc_nulls_last("leave_date")))


def report_unused_access(t: AccessTables) -> DataFrame:
    """Dormant assignments at the default policy, longest inactive first."""
    return (dormant_access_rows(t, AS_OF, DORMANT_DAYS)
            .select("employee_id", F.col("employee_name").alias("name"), "department", "app_name",
                    "entitlement_name", "last_used_date", "days_inactive")
            .orderBy(F.desc("days_inactive")))


def report_cleanup_candidates(t: AccessTables) -> DataFrame:
    """Applications with no active holder; unsorted."""
    return unused_applications_rows(t)


def report_mover_issues(t: AccessTables) -> DataFrame:
    """Mover assignments outside the current and exempt departments; unsorted."""
    return (mover_access_rows(t, EXEMPT_DEPARTMENTS)
            .select("employee_id", F.col("employee_name").alias("name"), "current_department",
                    "app_owner_department", "app_name", "entitlement_name", "granted_date"))


def report_business_roles(t: AccessTables) -> DataFrame:
    """Mined roles at the default threshold, by department."""
    return mine_roles(t, ROLE_THRESHOLD)


class Section(NamedTuple):
    position: int
    name: str
    high_risk: bool
    build: Callable[[AccessTables], DataFrame]
    headers: dict  # column -> display header; columns not listed show their own name


SECTIONS = (
    Section(1, "Summary", False, report_summary,
            {"metric": "Metric", "count_value": "Count / Value", "risk_level": "Risk Level",
             "description": "Description"}),
    Section(2, "Leavers with Access", True, report_leavers, {}),
    Section(3, "Unused Access", False, report_unused_access, {}),
    Section(4, "Cleanup Candidates", False, report_cleanup_candidates, {}),
    Section(5, "Mover Issues", False, report_mover_issues, {}),
    Section(6, "Proposed Business Roles", False, report_business_roles,
            {"department": "Department", "proposed_role_name": "Proposed Role Name",
             "entitlements_included": "Entitlements Included", "employees_covered": "Employees Covered"}),
)


def with_headers(df: DataFrame, headers: dict) -> DataFrame:
    """Rename columns to their display headers."""
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def column_widths(section: str, df: DataFrame, headers: dict) -> DataFrame:
    """``(section, column_name, max_length, width)`` for each column of ``df``: one
    aggregation pass over the section computing every column's longest rendered value."""
    fields = df.schema.fields
    longest = df.agg(*[F.max(F.length(render_text(f.name, f.dataType))).alias(f"m{i}")
                       for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(headers.get(f.name, f.name)).alias("column_name"),
                 F.greatest(F.coalesce(F.col(f"m{i}"), F.lit(0)),
                            F.lit(len(headers.get(f.name, f.name)))).cast("int").alias("max_length"))
        for i, f in enumerate(fields)])).alias("c")
    return (longest.select(F.lit(section).alias("section"), rows)
            .select("section", "c.column_name", "c.max_length",
                    F.greatest(F.col("c.max_length") + F.lit(WIDTH_PADDING), F.lit(MIN_WIDTH))
                    .cast("int").alias("width")))


def report_column_widths(t: AccessTables) -> DataFrame:
    """Column widths of every section, headers included."""
    parts = [column_widths(s.name, s.build(t), s.headers) for s in SECTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_report(t: AccessTables) -> dict:
    """The six sections by name, each with its display headers as column names."""
    return {s.name: with_headers(s.build(t), s.headers) for s in SECTIONS}
