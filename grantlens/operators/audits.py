"""Access audits: who holds what they should not.

All audits start from the assignment fact table.  The catalog (entitlements joined to
applications) is small and fixed-size, so it is broadcast to the fact table behind a
row-count check; the join to employees is left to the planner, which broadcasts a
small roster and otherwise shuffles both sides on ``employee_id`` (AQE splits skewed
keys).  Only ids and dates are shuffled: the catalog first says which entitlements count,
and its texts are added afterwards.  Employee filters such as ``status = 'leaver'`` are
applied to the roster before the join so the fact side is matched against as few keys as
possible.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from grantlens.config import AS_OF, DORMANT_DAYS, EXEMPT_DEPARTMENTS
from grantlens.functions.dates import (
    DateLike,
    cutoff_day,
    date_on_or_before,
    day_literal,
    days_between,
)
from grantlens.model import ACTIVE, LEAVER, MOVER, AccessTables


def _roster(t: AccessTables, status: str | None = None) -> DataFrame:
    emp = t.employees.select(
        "employee_id", F.col("name").alias("employee_name"), "department", "job_title",
        F.col("status").alias("employee_status"), "hire_date", "leave_date")
    if status is not None:
        emp = emp.where(F.col("employee_status") == F.lit(status))
    return emp


def _detail(t: AccessTables, status: str | None = None, assignments: DataFrame | None = None,
            entitlements: Column | None = None) -> DataFrame:
    """Assignments inner-joined to catalog and roster (optionally one status only, and only
    catalog rows that meet the condition ``entitlements``)."""
    aa = t.access_assignments if assignments is None else assignments
    catalog = t.catalog() if entitlements is None else t.catalog().where(entitlements)
    if _has_holders(aa):
        held = aa if status is None else aa.where(F.col("employee_status") == F.lit(status))
        return held.join(catalog, "entitlement_id", "inner")
    return join_holder_and_catalog(t, aa, _roster(t, status), catalog)


def with_holders(t: AccessTables) -> AccessTables:
    """The same tables, each assignment with its holder, for several audits to share once stored.

    Assignments of unknown employees drop out, as they do in each of these audits.
    """
    return t.with_assignments(t.access_assignments.join(_roster(t).drop("job_title", "hire_date"), "employee_id", "inner"))


def _has_holders(assignments: DataFrame) -> bool:
    return "employee_status" in assignments.columns


def join_holder_and_catalog(t: AccessTables, rows: DataFrame, roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` inner-joined to ``roster`` and to ``catalog``, which is taken from ``t.catalog()``."""
    if not t.catalog_is_small():
        return rows.join(catalog, "entitlement_id", "inner").join(roster, "employee_id", "inner")
    return (rows.join(catalog.select("entitlement_id"), "entitlement_id", "left_semi")
            .join(roster, "employee_id", "inner")
            .join(catalog, "entitlement_id", "inner"))


def access_detail(t: AccessTables) -> DataFrame:
    """One row per assignment with its employee, entitlement and application.

    Inner joins: orphan employees or entitlements, and entitlements with a NULL or
    unknown ``app_id``, drop out.  Repeated assignment rows stay repeated.
    """
    return _detail(t).select(
        "employee_id", "employee_name", "department", "job_title", "employee_status",
        "hire_date", "leave_date", "entitlement_id", "entitlement_name", "app_id", "app_name",
        "owner_department", "app_status", "granted_date", "last_used_date")


def leaver_access_rows(t: AccessTables) -> DataFrame:
    """Unsorted rows of :func:`leaver_access`."""
    return _detail(t, LEAVER).select(
        "employee_id", "employee_name", "department", "leave_date", "app_name",
        "entitlement_name", "granted_date", "last_used_date")


def leaver_access(t: AccessTables) -> DataFrame:
    """Every assignment still held by an employee whose status is exactly ``leaver``.

    Holding the row is the finding: neither the leave date nor last use is tested.
    Sorted by leave date, latest first, unknown leave dates last.
    """
    return leaver_access_rows(t).orderBy(
        F.desc_nulls_last("leave_date"), "employee_id", "app_name", "entitlement_name")


def leaver_access_after_leave(t: AccessTables) -> DataFrame:
    """Leaver assignments last used after the leave date: access used after exit."""
    rows = _detail(t, LEAVER).where(F.col("last_used_date") > F.col("leave_date"))
    return rows.select(
        "employee_id", "employee_name", "department", "leave_date", "app_name",
        "entitlement_name", "last_used_date",
        days_between("last_used_date", "leave_date").alias("days_after_leave"))


def _dormant_filter(as_of: DateLike, dormant_days: int) -> Column:
    # last_used_date is already typed here; NULL never compares true.
    return F.col("last_used_date") <= day_literal(cutoff_day(as_of, dormant_days))


def dormant_access_rows(t: AccessTables, as_of: DateLike = AS_OF,
                        dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Unsorted rows of :func:`dormant_access`."""
    aa = t.assignments_by_text(raw_dormant_filter(as_of, dormant_days),
                               _dormant_filter(as_of, dormant_days))
    return _detail(t, assignments=aa).select(
        "employee_id", "employee_name", "department", "app_name", "entitlement_name",
        "last_used_date",
        days_between(day_literal(as_of), F.col("last_used_date")).alias("days_inactive"))


def dormant_access(t: AccessTables, as_of: DateLike = AS_OF,
                   dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Assignments last used at least ``dormant_days`` before ``as_of``, any status.

    Never-used (NULL) and future uses are not dormant; exactly ``dormant_days`` is.
    Sorted by days inactive, longest first.
    """
    return dormant_access_rows(t, as_of, dormant_days).orderBy(
        F.desc("days_inactive"), "employee_id", "app_name", "entitlement_name")


def never_used_access(t: AccessTables, as_of: DateLike = AS_OF) -> DataFrame:
    """Assignments whose last use is NULL in the source, which dormancy leaves out.

    A non-NULL text that is not a date is not "never used", so this reads the raw
    last-use text of the bundle.  Any status; repeats kept.
    """
    aa = t.assignments_by_text(F.col("last_used_date").isNull(), None)
    return _detail(t, assignments=aa).select(
        "employee_id", "employee_name", "department", "employee_status", "app_name",
        "entitlement_name", "granted_date",
        days_between(day_literal(as_of), F.col("granted_date")).alias("days_since_grant"))


def apps_with_active_holder(t: AccessTables) -> DataFrame:
    """Distinct ``app_id`` of applications held by at least one active employee."""
    ents = t.entitlement_dim().where(F.col("app_id").isNotNull()).select("entitlement_id", "app_id")
    if _has_holders(t.access_assignments):
        held = t.access_assignments.where(F.col("employee_status") == F.lit(ACTIVE))
    else:
        # Pairs are not made distinct before the join: nearly all are, and a task would hold them all.
        active = t.employees.where(F.col("status") == F.lit(ACTIVE)).select("employee_id")
        held = (t.access_assignments.select("employee_id", "entitlement_id")
                .join(ents.select("entitlement_id"), "entitlement_id", "left_semi")
                .join(active, "employee_id", "left_semi"))
    return held.select("entitlement_id").distinct().join(ents, "entitlement_id", "inner").select("app_id").distinct()


def unused_applications_rows(t: AccessTables) -> DataFrame:
    """Unsorted rows of :func:`unused_applications`."""
    return (t.applications.join(apps_with_active_holder(t), "app_id", "left_anti")
            .select("app_id", "app_name", "owner_department", F.col("status").alias("app_status")))


def unused_applications(t: AccessTables) -> DataFrame:
    """Applications that no employee with status exactly ``active`` holds.

    Applications with no entitlements, no assignments, or only mover, leaver or
    unknown holders are listed; retired applications are treated like any other.
    """
    return unused_applications_rows(t).orderBy("app_id")


def owner_is_not_exempt(exempt_departments: Iterable[str]) -> Column:
    """The application belongs to a department, and not to an exempt one."""
    exempt, owner = list(exempt_departments), F.col("owner_department")
    return ~owner.isin(*exempt) if exempt else owner.isNotNull()


def mover_condition(exempt_departments: Iterable[str]) -> Column:
    """Owner differs from the mover's department and is not exempt (NULLs never match)."""
    return (F.col("owner_department") != F.col("department")) & owner_is_not_exempt(exempt_departments)


def mover_access_rows(t: AccessTables, exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS,
                      assignments: DataFrame | None = None) -> DataFrame:
    """Unsorted rows of :func:`mover_access`."""
    exempt = tuple(exempt_departments)
    rows = _detail(t, MOVER, assignments, owner_is_not_exempt(exempt)).where(mover_condition(exempt))
    return rows.select(
        "employee_id", "employee_name", F.col("department").alias("current_department"),
        F.col("owner_department").alias("app_owner_department"), "app_name",
        "entitlement_name", "granted_date")


def mover_access(t: AccessTables, exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS) -> DataFrame:
    """Mover assignments on applications owned by neither their department nor an
    exempt one: privilege kept from a former job.  Sorted by employee."""
    return mover_access_rows(t, exempt_departments).orderBy(
        "employee_id", "app_name", "entitlement_name")


def entitlements_per_application(t: AccessTables) -> DataFrame:
    """Entitlements defined per application, 0 included; most first."""
    per_app = (t.entitlements.where(F.col("app_id").isNotNull())
               .groupBy("app_id").agg(F.count(F.lit(1)).alias("n")))
    return (t.applications.join(per_app, "app_id", "left")
            .select("app_id", "app_name", "owner_department",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_entitlements"))
            .orderBy(F.desc("total_entitlements"), "app_id"))


def employees_without_access(t: AccessTables) -> DataFrame:
    """Active employees who hold no assignment row at all (any entitlement counts)."""
    return (t.employees.where(F.col("status") == F.lit(ACTIVE))
            .join(t.access_assignments.select("employee_id").distinct(), "employee_id", "left_anti")
            .select("employee_id", "name", "department", "hire_date"))


def assignment_is_dormant(as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS) -> Column:
    """Typed ``last_used_date`` on or before the dormancy cutoff."""
    return F.coalesce(F.col("last_used_date") <= day_literal(cutoff_day(as_of, dormant_days)),
                      F.lit(False))


def raw_dormant_filter(as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS) -> Column:
    """Dormancy on the raw text column, with a Parquet-pushable bound."""
    return date_on_or_before("last_used_date", cutoff_day(as_of, dormant_days))


def orphan_account_access(t: AccessTables) -> DataFrame:
    """Assignments held by an employee id with no HR record: accounts nobody owns.

    The roster is anti-joined on the pre-aggregated (employee, entitlement) pairs, so
    the shuffle on ``employee_id`` carries each pair once; entitlements and their
    application are looked up in the catalog (left joins, so an unknown entitlement
    still shows).  ``assignment_rows`` counts the pair's rows, repeats included.
    """
    pairs = (t.access_assignments.groupBy("employee_id", "entitlement_id")
             .agg(F.count(F.lit(1)).cast("bigint").alias("assignment_rows"),
                  F.max("last_used_date").alias("last_used_date")))
    orphans = pairs.join(t.employees.select("employee_id"), "employee_id", "left_anti")
    ents = t.entitlement_dim().select("entitlement_id", "app_id", "entitlement_name")
    apps = t.application_dim().select("app_id", "app_name")
    return (orphans.join(ents, "entitlement_id", "left").join(apps, "app_id", "left")
            .select("employee_id", "entitlement_id", "entitlement_name", "app_name",
                    "assignment_rows", "last_used_date"))


def retired_application_access(t: AccessTables) -> DataFrame:
    """Assignments on applications whose status is exactly ``retired``, with holder.

    Retired applications are a handful of catalog rows, so they are filtered before
    the broadcast join and the fact table is matched against very few entitlements.
    """
    retired = t.catalog().where(F.col("app_status") == F.lit("retired"))
    return (t.access_assignments.join(retired, "entitlement_id", "inner")
            .join(_roster(t), "employee_id", "left")
            .select("employee_id", "employee_name", "employee_status", "app_id", "app_name",
                    "entitlement_name", "granted_date", "last_used_date"))
