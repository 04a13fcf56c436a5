"""Review findings broken down by department, application, employee and department
pair, exact and approximate, plus the consolidated assignment table and the
revocation worklist built on it.

Breakdowns pre-aggregate the assignment fact table at the finest grain that still
decides every flag - (employee, application owner) or (employee, application) - before
joining the roster, so the shuffle on ``employee_id`` carries a few rows per employee
instead of every assignment.  Distinct counts are exact unless the function says it
estimates; estimates use HLL sketches that merge map-side, so even a hot
department or application never funnels its raw ids into one task.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, functions as F

from grantlens.config import AS_OF, DORMANT_DAYS, EXEMPT_DEPARTMENTS
from grantlens.functions.dates import DateLike, parse_date
from grantlens.model import ACTIVE, LEAVER, MOVER, AccessTables
from grantlens.operators.audits import assignment_is_dormant, join_holder_and_catalog, mover_access_rows, mover_condition
from grantlens.operators.roles import active_holdings, department_headcount

# Size of the HLL sketches used for estimates: 2^16 buckets, about 0.4% relative
# standard error once a group is large.  While a group is small the sketch keeps a
# list of hashed ids, so small counts come out exact rather than approximately right.
SKETCH_LG_K = 16


def _estimate_distinct(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def department_risk_summary(t: AccessTables, as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS,
                            exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS) -> DataFrame:
    """Per current department: employees, active employees, leavers holding access,
    dormant assignment rows of its employees and mover privilege-creep rows."""
    owners = t.catalog().select("entitlement_id", "owner_department", F.lit(True).alias("in_catalog"))
    per_owner = (t.access_assignments
                 .join(owners, "entitlement_id", "left")
                 .groupBy("employee_id", "owner_department", "in_catalog")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(assignment_is_dormant(as_of, dormant_days)).alias("dormant_rows")))
    emp = t.employees.select("employee_id", "department", "status")
    joined = per_owner.join(emp, "employee_id", "inner")
    mover_rows = F.when((F.col("status") == F.lit(MOVER)) & F.col("in_catalog")
                        & F.coalesce(mover_condition(exempt_departments), F.lit(False)),
                        F.col("rows")).otherwise(F.lit(0))
    per_emp = joined.groupBy("employee_id", "department", "status").agg(
        F.sum("dormant_rows").alias("dormant_rows"), F.sum(mover_rows).alias("mover_rows"))
    findings = per_emp.groupBy("department").agg(
        F.count_if(F.col("status") == F.lit(LEAVER)).alias("leavers_with_access"),
        F.sum("dormant_rows").alias("dormant_assignments"),
        F.sum("mover_rows").alias("mover_issues"))
    heads = t.employees.groupBy("department").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(F.col("status") == F.lit(ACTIVE)).cast("bigint").alias("active_employees"))
    return (heads.join(findings, heads["department"].eqNullSafe(findings["department"]), "left")
            .select(heads["department"], "employees", "active_employees",
                    F.coalesce("leavers_with_access", F.lit(0)).cast("bigint").alias("leavers_with_access"),
                    F.coalesce("dormant_assignments", F.lit(0)).cast("bigint").alias("dormant_assignments"),
                    F.coalesce("mover_issues", F.lit(0)).cast("bigint").alias("mover_issues")))


def application_risk_summary(t: AccessTables, as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS,
                             exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS) -> DataFrame:
    """Per application: rows of the joined access detail, distinct active holders, and
    leaver, dormant and mover rows; zeros for applications nobody holds."""
    cat = t.catalog().select("entitlement_id", "app_id", "owner_department")
    per_app = (t.access_assignments.join(cat, "entitlement_id", "inner")
               .groupBy("employee_id", "app_id", "owner_department")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(assignment_is_dormant(as_of, dormant_days)).alias("dormant_rows")))
    emp = t.employees.select("employee_id", "department", "status")
    joined = per_app.join(emp, "employee_id", "inner")
    is_mover = (F.col("status") == F.lit(MOVER)) & F.coalesce(mover_condition(exempt_departments), F.lit(False))
    stats = joined.groupBy("app_id").agg(
        F.sum("rows").alias("total_rows"),
        F.count_if(F.col("status") == F.lit(ACTIVE)).alias("active_holders"),
        F.sum(F.when(F.col("status") == F.lit(LEAVER), F.col("rows")).otherwise(0)).alias("leaver_rows"),
        F.sum("dormant_rows").alias("dormant_rows"),
        F.sum(F.when(is_mover, F.col("rows")).otherwise(0)).alias("mover_rows"))
    apps = t.applications.select("app_id", "app_name", F.col("status").alias("app_status"))
    return (apps.join(stats, "app_id", "left")
            .select("app_id", "app_name", "app_status",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_rows", "active_holders", "leaver_rows", "dormant_rows", "mover_rows")]))


def employee_access_profile(t: AccessTables, as_of: DateLike = AS_OF,
                            dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Per employee holding anything: rows, distinct entitlements and applications,
    dormant and never-used rows, and the latest use."""
    if t.raw is None:
        raise ValueError("employee_access_profile reads the raw last-use text; load with load_tables")
    aa = t.raw["access_assignments"].select(
        "employee_id", "entitlement_id",
        F.col("last_used_date").isNull().alias("never_used"),
        parse_date("last_used_date").alias("last_used_date"))
    ents = t.entitlement_dim().select("entitlement_id", "app_id")
    per_pair = (aa.groupBy("employee_id", "entitlement_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(assignment_is_dormant(as_of, dormant_days)).alias("dormant_rows"),
                     F.count_if("never_used").alias("never_used_rows"),
                     F.max("last_used_date").alias("last_activity")))
    per_emp = (per_pair.join(ents, "entitlement_id", "left")
               .groupBy("employee_id")
               .agg(F.sum("rows").cast("bigint").alias("assignment_rows"),
                    F.count(F.lit(1)).cast("bigint").alias("distinct_entitlements"),
                    F.count_distinct("app_id").cast("bigint").alias("distinct_applications"),
                    F.sum("dormant_rows").cast("bigint").alias("dormant_rows"),
                    F.sum("never_used_rows").cast("bigint").alias("never_used_rows"),
                    F.max("last_activity").alias("last_activity")))
    return (per_emp.join(t.employees.select("employee_id", "status", "department"), "employee_id", "inner")
            .select("employee_id", "status", "department", "assignment_rows", "distinct_entitlements",
                    "distinct_applications", "dormant_rows", "never_used_rows", "last_activity"))


def mover_access_by_department_pair(t: AccessTables,
                                    exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS) -> DataFrame:
    """Mover privilege-creep rows and distinct movers per (current, owning) department."""
    rows = mover_access_rows(t, exempt_departments, t.assignments_by_employee())
    per_mover = rows.groupBy("current_department", "app_owner_department", "employee_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_mover.groupBy("current_department", "app_owner_department").agg(
        F.sum("n").cast("bigint").alias("assignment_rows"),
        F.count(F.lit(1)).cast("bigint").alias("movers"))


def approx_entitlement_coverage(t: AccessTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct active holders per (department, name) and coverage.

    One shuffle of mergeable sketches instead of a distinct shuffle of every
    (employee, department, name) triple; the headcount stays exact.
    """
    holders = (active_holdings(t)
               .where(F.col("department").isNotNull() & F.col("entitlement_name").isNotNull())
               .groupBy("department", "entitlement_name")
               .agg(_estimate_distinct("employee_id", lg_k).alias("holders_estimate")))
    hc = department_headcount(t).where(F.col("department").isNotNull())
    return (holders.join(hc, "department", "inner")
            .select("department", "entitlement_name",
                    F.col("total_employees").cast("bigint").alias("total_dept_employees"),
                    "holders_estimate",
                    (F.col("holders_estimate") / F.col("total_employees").cast("double")).alias("coverage_estimate")))


def approx_active_users_per_application(t: AccessTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct active users of each application held by one at least."""
    active = t.employees.where(F.col("status") == F.lit(ACTIVE)).select("employee_id")
    cat = t.catalog().select("entitlement_id", "app_id", "app_name")
    return (t.access_assignments.select("employee_id", "entitlement_id")
            .join(cat, "entitlement_id", "inner")
            .join(active, "employee_id", "left_semi")
            .groupBy("app_id", "app_name")
            .agg(_estimate_distinct("employee_id", lg_k).alias("active_users_estimate")))


def consolidate(assignments: DataFrame) -> DataFrame:
    """One row per (employee_id, entitlement_id): earliest non-NULL grant, latest
    non-NULL use, and the number of input rows.  Typed input; orphans kept.  Run on its
    own output it returns the same pairs and dates with ``source_rows`` 1."""
    return (assignments.groupBy("employee_id", "entitlement_id")
            .agg(F.min("granted_date").alias("granted_date"),
                 F.max("last_used_date").alias("last_used_date"),
                 F.count(F.lit(1)).cast("bigint").alias("source_rows")))


def merge_consolidated(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a consolidated ``delivery`` into a consolidated ``current`` table.

    Both sides carry ``source_rows``; a pair present on both keeps the earliest grant
    and latest use and adds the row counts.  Min, max and sum are associative and
    commutative, so any split or order of deliveries gives the same table.
    """
    cols = ["employee_id", "entitlement_id", "granted_date", "last_used_date", "source_rows"]
    return (current.select(*cols).unionByName(delivery.select(*cols))
            .groupBy("employee_id", "entitlement_id")
            .agg(F.min("granted_date").alias("granted_date"),
                 F.max("last_used_date").alias("last_used_date"),
                 F.sum("source_rows").cast("bigint").alias("source_rows")))


def consolidated_assignments(t: AccessTables) -> DataFrame:
    """:func:`consolidate` over the bundle's assignment table; the pairs of an employee stay together."""
    return consolidate(t.assignments_by_employee().select(
        "employee_id", "entitlement_id", "granted_date", "last_used_date"))


def revocation_worklist(t: AccessTables, as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS,
                        exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS,
                        consolidated: DataFrame | None = None) -> DataFrame:
    """One row per held (employee, entitlement) pair that any audit flags, with the
    reasons: leaver, dormant (on the consolidated last use) and mover creep."""
    pairs = consolidated_assignments(t) if consolidated is None else consolidated
    cat = t.catalog().select("entitlement_id", "entitlement_name", "app_name", "owner_department")
    emp = t.employees.select("employee_id", F.col("name").alias("employee_name"), "department", "status")
    joined = join_holder_and_catalog(t, pairs, emp, cat)
    flagged = joined.select(
        "employee_id", "entitlement_id", "employee_name", "department", "app_name", "entitlement_name",
        "last_used_date",
        F.coalesce(F.col("status") == F.lit(LEAVER), F.lit(False)).alias("leaver"),
        assignment_is_dormant(as_of, dormant_days).alias("dormant"),
        F.coalesce((F.col("status") == F.lit(MOVER)) & mover_condition(exempt_departments),
                   F.lit(False)).alias("mover_creep"))
    return flagged.where(F.col("leaver") | F.col("dormant") | F.col("mover_creep"))
