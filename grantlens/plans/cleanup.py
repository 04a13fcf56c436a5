"""Act on the findings: revoke flagged access, and replace single grants by roles.

Neither job changes its input.  Both write what would hold afterwards, for the system that
applies it, and return how the counts change.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlens.config import ROLE_THRESHOLD
from grantlens.model import ASSIGNMENTS, TABLE_NAMES
from grantlens.operators.breakdowns import revocation_worklist
from grantlens.operators.roles import mark_role_grants, role_definitions
from grantlens.operators.summary import risk_summary
from grantlens.plans.publish import check_target, default_target, publish
from grantlens.plans.review import stored_inputs
from grantlens.sources.tables import load_tables, read_raw, tables_from_raw, type_table
from grantlens.sources.writers import run_concurrently

PAIR = ["employee_id", "entitlement_id"]
REASONS = ["leaver", "dormant", "mover_creep"]


def access_cleanup(spark: SparkSession, location: str, target: str | None = None, **policy) -> DataFrame:
    """Revoke every assignment whose pair is on the revocation worklist.

    Writes ``kept`` and ``revoked`` under ``target``: together the rows of the assignment
    table, values unchanged, the revoked ones with their reasons.  Returns the six review
    counts before and after.  ``policy`` goes to the worklist and the counts.
    """
    target = target or default_target(spark, location, "access_cleanup")
    check_target(location, target)

    def store(name, rows):
        return lambda: (name, publish(spark, rows, os.path.join(target, name)))

    raw = dict(run_concurrently([store(name, read_raw(spark, location, name)) for name in TABLE_NAMES]))
    before = tables_from_raw(raw)
    _, flagged = store("worklist", revocation_worklist(before, **policy).select(*PAIR, *REASONS))()
    held = raw[ASSIGNMENTS]
    # Both outputs read the marked rows; keeping them on disk joins them once.
    marked = held.join(flagged, PAIR, "left").select(*held.columns, *REASONS).persist(StorageLevel.DISK_ONLY)
    try:
        written = dict(run_concurrently([
            store("kept", marked.where(F.col(REASONS[0]).isNull()).select(*held.columns)),
            store("revoked", marked.where(F.col(REASONS[0]).isNotNull()))]))
    finally:
        marked.unpersist()
    after = before.with_assignments(type_table(written["kept"], ASSIGNMENTS), written["kept"])
    counts = risk_summary(before, **policy).select("position", "metric", F.col("value").alias("value_before"))
    return (counts.join(risk_summary(after, **policy).select("position", F.col("value").alias("value_after")),
                        "position").orderBy("position"))


def adopt_business_roles(spark: SparkSession, location: str, threshold: float = ROLE_THRESHOLD,
                         target: str | None = None) -> DataFrame:
    """Give the mined roles to the employees who already hold everything in them.

    Writes ``memberships`` (one row per member) and ``direct_grants`` (all holdings of active
    employees that no role replaces) under ``target``.  Returns per role its members, the
    grants it replaces and the grants that stay direct in its department.
    """
    target = target or default_target(spark, location, "business_roles")
    check_target(location, target)
    t = stored_inputs(spark, load_tables(spark, location), target)
    roles = publish(spark, role_definitions(t, threshold).select("department", "role_name"),
                    os.path.join(target, "roles"))
    grants = publish(spark, mark_role_grants(t, threshold), os.path.join(target, "grants"))
    members = grants.where("by_role").select("employee_id", "department").distinct().join(roles, "department")
    run_concurrently([
        lambda: publish(spark, members, os.path.join(target, "memberships")),
        lambda: publish(spark, grants.where("not by_role").drop("by_role"), os.path.join(target, "direct_grants"))])
    # Employees first: departments are few and of very different size.
    per_department = (grants.groupBy("department", "employee_id")
                      .agg(F.count_if("by_role").alias("replaced"), F.count_if(~F.col("by_role")).alias("direct"))
                      .groupBy("department")
                      .agg(F.count_if(F.col("replaced") > 0).alias("members"),
                           F.sum("replaced").alias("replaced_grants"), F.sum("direct").alias("direct_grants")))
    return roles.join(per_department, "department").select(
        "department", "role_name", "members", "replaced_grants", "direct_grants")
