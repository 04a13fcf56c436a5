"""The six review counts, their labelled summary and a dormancy policy sweep.

Each count is a one-row DataFrame with one BIGINT column, 0 on empty input.  Counts
are computed where they are cheapest: headcounts from the roster alone, dormancy from
the assignment table alone (no join), and leavers as distinct people via a semi-join.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, functions as F

from grantlens.config import AS_OF, DORMANT_DAYS, DORMANT_SWEEP_DAYS, EXEMPT_DEPARTMENTS
from grantlens.functions.dates import DateLike, cutoff_day, date_on_or_before, day_literal
from grantlens.model import ACTIVE, LEAVER, AccessTables
from grantlens.operators.audits import (
    _dormant_filter,
    mover_access_rows,
    raw_dormant_filter,
    unused_applications_rows,
)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def total_employees(t: AccessTables) -> DataFrame:
    """All employee rows, whatever their status."""
    return _count(t.employees, "total_employees")


def active_employees(t: AccessTables) -> DataFrame:
    """Employees whose status is exactly ``active``; movers are not active."""
    return _count(t.employees.where(F.col("status") == F.lit(ACTIVE)), "active_employees")


def leavers_with_access(t: AccessTables) -> DataFrame:
    """Distinct leavers holding at least one assignment row, on any entitlement."""
    leavers = t.employees.where(F.col("status") == F.lit(LEAVER)).select("employee_id")
    holders = (t.access_assignments.select("employee_id").distinct()
               .join(leavers, "employee_id", "left_semi"))
    return holders.agg(F.count(F.lit(1)).cast("bigint").alias("leavers_with_access"))


def dormant_assignments(t: AccessTables, as_of: DateLike = AS_OF,
                        dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Assignment rows, repeats and orphans included, dormant at ``as_of``; no join."""
    aa = t.assignments_by_text(raw_dormant_filter(as_of, dormant_days),
                               _dormant_filter(as_of, dormant_days))
    return _count(aa, "dormant_assignments")


def unused_application_count(t: AccessTables) -> DataFrame:
    """Number of applications with no active holder."""
    return _count(unused_applications_rows(t), "unused_applications")


def mover_issue_count(t: AccessTables, exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS) -> DataFrame:
    """Mover assignment rows (not people) on applications owned elsewhere."""
    return _count(mover_access_rows(t, exempt_departments), "mover_issues")


# Labels of the review summary: metric, risk level and description, by position.
# Risk levels are fixed and never depend on the counts.
SUMMARY_LABELS = (
    (1, "Total Employees", "Info", "Total employee headcount"),
    (2, "Active Employees", "Info", "Currently employed staff"),
    (3, "Leavers with Active Access", "HIGH", "Former employees holding access"),
    (4, "Dormant Access ({days}+ Days)", "MEDIUM", "Access accounts unused in 6+ months"),
    (5, "Unused Applications", "LOW", "Applications with zero active users"),
    (6, "Mover Privilege Creep Issues", "MEDIUM", "Movers retaining old department access"),
)


def risk_summary(t: AccessTables, as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS,
                 exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS,
                 known: dict | None = None) -> DataFrame:
    """The six counts stacked with fixed labels: position, metric, value, risk_level,
    description.  The dormancy label follows ``dormant_days``.

    ``known`` maps a position to a count already computed with the same policy (for
    example the row count of a written mover dataset), which is then used instead of
    computing it again.
    """
    exempt = tuple(exempt_departments)
    builders = {
        1: lambda: total_employees(t),
        2: lambda: active_employees(t),
        3: lambda: leavers_with_access(t),
        4: lambda: dormant_assignments(t, as_of, dormant_days),
        5: lambda: unused_application_count(t),
        6: lambda: mover_issue_count(t, exempt),
    }
    spark = t.employees.sparkSession
    known = known or {}
    counts = [spark.createDataFrame([(int(known[pos]),)], "value bigint") if pos in known else builders[pos]()
              for pos in sorted(builders)]
    parts = []
    for (pos, metric, level, desc), df in zip(SUMMARY_LABELS, counts):
        value = df.columns[0]
        parts.append(df.select(
            F.lit(pos).cast("int").alias("position"),
            F.lit(metric.format(days=dormant_days)).alias("metric"),
            F.col(value).alias("value"),
            F.lit(level).alias("risk_level"),
            F.lit(desc).alias("description")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("position")


def dormant_threshold_sweep(t: AccessTables, as_of: DateLike = AS_OF,
                            periods: Sequence[int] = DORMANT_SWEEP_DAYS) -> DataFrame:
    """Dormant rows and distinct holders for several dormancy periods in one pass.

    Rows that cannot be dormant for the shortest period are dropped at the scan; each
    remaining row is tagged with every period it is dormant for (a short generated
    array, not a join), then counted per period.
    """
    periods = sorted({int(p) for p in periods})
    if not periods:
        raise ValueError("at least one dormancy period is needed")
    widest = cutoff_day(as_of, periods[0])
    aa = t.assignments_by_text(date_on_or_before("last_used_date", widest),
                               F.col("last_used_date") <= day_literal(widest))
    tags = F.array(*[
        F.when(F.col("last_used_date") <= day_literal(cutoff_day(as_of, p)), F.lit(p))
        for p in periods])
    tagged = (aa.select("employee_id", F.explode(F.array_compact(tags)).alias("dormant_days")))
    counted = tagged.groupBy("dormant_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("dormant_assignments"),
        F.count_distinct("employee_id").cast("bigint").alias("dormant_holders"))
    spark = t.access_assignments.sparkSession
    grid = spark.createDataFrame([(p, cutoff_day(as_of, p)) for p in periods],
                                 "dormant_days int, cutoff date")
    return (grid.join(counted, "dormant_days", "left")
            .select("dormant_days", "cutoff",
                    F.coalesce("dormant_assignments", F.lit(0)).cast("bigint").alias("dormant_assignments"),
                    F.coalesce("dormant_holders", F.lit(0)).cast("bigint").alias("dormant_holders"))
            .orderBy("dormant_days"))
