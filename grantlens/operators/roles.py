"""Role mining: one baseline business role per department.

For department *d* with active headcount *N*, an entitlement name *e* joins the role
when the share of active employees of *d* holding *e* reaches the threshold
(``holders / N >= threshold``, divided in doubles).  An employee is covered when they
hold every name of the role.  This is a per-item frequency cut, not itemset mining.

Plan shape: active holdings are reduced to distinct (employee, department, name)
triples.  The assignments are dealt out by employee, a bounded number to each task, so one
hot department or name never lands in a single task.  Coverage is a count per (department, name).  The qualifying
names are a derived set of at most (departments of active staff) x (names in the
catalog) rows; when that product is proven below ``ROLE_NAMES_BROADCAST_MAX_ROWS`` the
set is broadcast to the triples, so they are not shuffled a second time; beyond it
the join shuffles.  Relational division is then a join and two counts - never a
per-department loop and never a whole department in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from grantlens.config import ROLE_SWEEP_THRESHOLDS, ROLE_THRESHOLD
from grantlens.functions.text import coverage_text
from grantlens.model import ACTIVE, AccessTables


# Largest (department, name) set broadcast to the held triples: a few MB.
ROLE_NAMES_BROADCAST_MAX_ROWS = 250_000


def _role_names(t: AccessTables, names: DataFrame) -> DataFrame:
    """``names`` (some department x catalog name pairs, or one row per department with its
    names), broadcast when the product of active departments and catalog names proves it
    small.  Departments are few, so a shuffle of employees on them would be lopsided."""
    key = "role_names"
    if key not in t._small:
        n_names = t.entitlement_dim().select("entitlement_name").distinct().count()
        n_depts = _active_roster(t).select("department").distinct().count()
        t._small[key] = n_names * n_depts <= ROLE_NAMES_BROADCAST_MAX_ROWS
    return F.broadcast(names) if t._small[key] else names


def _active_roster(t: AccessTables) -> DataFrame:
    return t.employees.where(F.col("status") == F.lit(ACTIVE)).select("employee_id", "department")


def active_holdings(t: AccessTables, assignments: DataFrame | None = None) -> DataFrame:
    """Assignments of active employees with the entitlement name; applications are
    not joined, so an entitlement with an unknown application still counts."""
    aa = t.access_assignments if assignments is None else assignments
    ents = t.entitlement_dim().select("entitlement_id", "entitlement_name")
    return (aa.select("employee_id", "entitlement_id")
            .join(ents, "entitlement_id", "inner")
            .join(_active_roster(t), "employee_id", "inner")
            .select("employee_id", "department", "entitlement_id", "entitlement_name"))


def held_names(t: AccessTables) -> DataFrame:
    """Distinct (employee_id, department, entitlement_name) of active holders with a
    known department and name: repeats and two ids of one name collapse."""
    return (active_holdings(t, t.assignments_by_employee())
            .where(F.col("department").isNotNull() & F.col("entitlement_name").isNotNull())
            .select("employee_id", "department", "entitlement_name")
            .distinct())


def department_headcount(t: AccessTables) -> DataFrame:
    """Active employees per department (exact text; NULL is one group)."""
    return (_active_roster(t).groupBy("department")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_employees")))


def _coverage_from(held: DataFrame, headcount: DataFrame) -> DataFrame:
    holders = held.groupBy("department", "entitlement_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("holders"))
    hc = headcount.where(F.col("department").isNotNull()).withColumnRenamed(
        "total_employees", "total_dept_employees")
    return (holders.join(hc, "department", "inner")
            .select("department", "entitlement_name", "holders", "total_dept_employees",
                    (F.col("holders").cast("double") / F.col("total_dept_employees").cast("double"))
                    .alias("coverage_pct")))


def entitlement_coverage(t: AccessTables) -> DataFrame:
    """Share of each department's active employees holding each entitlement name.

    ``coverage_pct`` is a 0-1 fraction.  Entitlements of retired applications count.
    """
    return _coverage_from(held_names(t), department_headcount(t))


def qualifying_entitlements(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """Coverage rows at or above ``threshold`` (compared after dividing)."""
    return entitlement_coverage(t).where(F.col("coverage_pct") >= F.lit(float(threshold)))


def _definitions_from(qualifying: DataFrame) -> DataFrame:
    # A role holds at most the distinct catalog names of one department.
    return (qualifying.groupBy("department")
            .agg(F.array_sort(F.collect_set("entitlement_name")).alias("entitlements"))
            .select("department", F.concat(F.col("department"), F.lit(" Business Role")).alias("role_name"),
                    "entitlements"))


def role_definitions(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """One role per department with a qualifying name; names in code-point order."""
    return _definitions_from(qualifying_entitlements(t, threshold))


def _sweep(t: AccessTables, thresholds: Sequence[float]) -> DataFrame:
    """(threshold, department, role_size, covered_employees, total_employees) for each
    threshold at which the department has a role.

    One pass: each held name carries its coverage; per employee, the held names at or
    above each threshold are counted (a conditional count per threshold), and the
    employee is covered when that count equals the role size at that threshold.
    """
    ths = sorted({float(x) for x in thresholds})
    lowest = ths[0]
    held = held_names(t)
    headcount = department_headcount(t)
    coverage = _coverage_from(held, headcount)
    candidates = coverage.where(F.col("coverage_pct") >= F.lit(lowest)).select(
        "department", "entitlement_name", "coverage_pct", "total_dept_employees")
    size_cols = [F.count_if(F.col("coverage_pct") >= F.lit(th)).cast("bigint").alias(f"s{i}")
                 for i, th in enumerate(ths)]
    sizes = candidates.groupBy("department").agg(
        F.first("total_dept_employees").alias("total_employees"), *size_cols)
    held_cov = held.join(_role_names(t, candidates.select("department", "entitlement_name", "coverage_pct")),
                         ["department", "entitlement_name"], "inner")
    per_emp = held_cov.groupBy("employee_id", "department").agg(*[
        F.count_if(F.col("coverage_pct") >= F.lit(th)).cast("bigint").alias(f"h{i}")
        for i, th in enumerate(ths)])
    covered = (per_emp.join(_role_names(t, sizes), "department", "inner")
               .groupBy("department").agg(*[
                   F.count_if((F.col(f"s{i}") > 0) & (F.col(f"h{i}") == F.col(f"s{i}")))
                   .cast("bigint").alias(f"c{i}") for i in range(len(ths))]))
    wide = sizes.join(covered, "department", "left")
    rows = F.explode(F.array(*[
        F.struct(F.lit(th).alias("threshold"), F.col(f"s{i}").alias("role_size"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).alias("covered_employees"))
        for i, th in enumerate(ths)])).alias("r")
    return (wide.select("department", "total_employees", rows)
            .select(F.col("r.threshold").cast("double").alias("threshold"), "department",
                    F.col("r.role_size").cast("bigint").alias("role_size"),
                    F.col("r.covered_employees").cast("bigint").alias("covered_employees"),
                    F.col("total_employees").cast("bigint").alias("total_employees"))
            .where(F.col("role_size") > 0))


def role_coverage(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """Active employees of each role's department holding every name of the role.

    Coverage may be below the threshold, even 0; such a role still has a row.
    """
    return _sweep(t, [threshold]).select("department", "covered_employees", "total_employees")


def mine_roles(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """The proposed roles: department, proposed_role_name, entitlements_included
    (names joined by ", ") and employees_covered (``k / n employees (p%)``)."""
    defs = role_definitions(t, threshold)
    cov = role_coverage(t, threshold)
    return (defs.join(cov, "department", "inner")
            .select("department", F.col("role_name").alias("proposed_role_name"),
                    F.array_join("entitlements", ", ").alias("entitlements_included"),
                    coverage_text("covered_employees", "total_employees").alias("employees_covered"))
            .orderBy("department"))


def role_gap_analysis(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """For each active employee of a department with a role, the role names they lack.

    The employee's held role names are gathered per employee (at most the role size)
    and subtracted from the role, so only missing names are ever produced.
    """
    qualifying = qualifying_entitlements(t, threshold).select("department", "entitlement_name")
    defs = _definitions_from(qualifying).select("department", "entitlements")
    held_role = (held_names(t).join(_role_names(t, qualifying), ["department", "entitlement_name"], "left_semi")
                 .groupBy("employee_id", "department")
                 .agg(F.collect_set("entitlement_name").alias("held")))
    staff = _active_roster(t).join(_role_names(t, defs), "department", "inner")
    return (staff.join(held_role, ["employee_id", "department"], "left")
            .select("employee_id", "department",
                    F.explode(F.array_except(
                        "entitlements", F.coalesce(F.col("held"), F.array().cast("array<string>"))))
                    .alias("missing_entitlement")))


def role_excess_access(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """For each active employee of a department with a role, held names outside it."""
    qualifying = qualifying_entitlements(t, threshold).select("department", "entitlement_name")
    role_depts = qualifying.select("department").distinct()
    return (held_names(t)
            .join(_role_names(t, role_depts), "department", "left_semi")
            .join(_role_names(t, qualifying), ["department", "entitlement_name"], "left_anti")
            .select("employee_id", "department", "entitlement_name"))


def role_threshold_sweep(t: AccessTables,
                         thresholds: Sequence[float] = ROLE_SWEEP_THRESHOLDS) -> DataFrame:
    """Role size and coverage at several thresholds, for choosing one."""
    return _sweep(t, thresholds).orderBy("threshold", "department")


def role_similarity(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """Pairs of departments whose roles share a name, most similar first.

    ``similarity`` is the Jaccard similarity of the two roles.  Roles are sets of catalog
    names, one per department, so the pairs do not grow with employees or assignments.
    """
    roles = role_definitions(t, threshold).select("department", "entitlements")
    names = roles.select("department", F.size("entitlements").alias("size"),
                         F.explode("entitlements").alias("entitlement_name"))
    a = names.select("entitlement_name", F.col("department").alias("department_a"), F.col("size").alias("size_a"))
    b = names.select("entitlement_name", F.col("department").alias("department_b"), F.col("size").alias("size_b"))
    shared = F.size("shared_entitlements")
    return (a.join(b, "entitlement_name").where("department_a < department_b")
            .groupBy("department_a", "department_b", "size_a", "size_b")
            .agg(F.array_sort(F.collect_set("entitlement_name")).alias("shared_entitlements"))
            .select("department_a", "department_b", "shared_entitlements",
                    (F.col("size_a") - shared).cast("bigint").alias("only_in_a"),
                    (F.col("size_b") - shared).cast("bigint").alias("only_in_b"),
                    (shared / (F.col("size_a") + F.col("size_b") - shared)).alias("similarity"))
            .orderBy(F.desc("similarity"), "department_a", "department_b"))


def mark_role_grants(t: AccessTables, threshold: float = ROLE_THRESHOLD) -> DataFrame:
    """Distinct holdings of active employees, each with ``by_role``: whether the holder is a
    member of their department's role and the role contains the entitlement's name.

    A member holds every name of the role, under whichever ids.
    """
    role_names = qualifying_entitlements(t, threshold).select(
        "department", "entitlement_name", F.lit(True).alias("in_role"))
    role_sizes = role_names.groupBy("department").agg(F.count(F.lit(1)).alias("role_size"))
    members = (held_names(t)
               .join(_role_names(t, role_names), ["department", "entitlement_name"])
               .groupBy("employee_id", "department").agg(F.count(F.lit(1)).alias("held"))
               .join(_role_names(t, role_sizes), "department")
               .where("held = role_size").select("employee_id", F.lit(True).alias("member")))
    return (active_holdings(t, t.assignments_by_employee()).distinct()
            .join(_role_names(t, role_names), ["department", "entitlement_name"], "left")
            .join(members, "employee_id", "left")
            .select("employee_id", "department", "entitlement_id", "entitlement_name",
                    (F.col("in_role").isNotNull() & F.col("member").isNotNull()).alias("by_role")))
