"""Consolidated assignments and the revocation worklist built on them, published.

Consolidation is one aggregation keyed by (employee_id, entitlement_id): it shuffles
each pair to one task, with map-side partial min/max/count, so even the company chat
entitlement held by a tenth of all rows is spread over every employee id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.model import AccessTables
from grantlens.operators.breakdowns import consolidated_assignments, revocation_worklist
from grantlens.plans.publish import check_target, default_target, publish
from grantlens.sources.tables import load_tables


def publish_consolidated(spark: SparkSession, tables: AccessTables, target: str) -> DataFrame:
    """Write the consolidated assignment table to ``target``, replacing it."""
    return publish(spark, consolidated_assignments(tables), target)


def publish_worklist(spark: SparkSession, tables: AccessTables, target: str, **policy) -> DataFrame:
    """Write the revocation worklist to ``target``, replacing the previous one."""
    return publish(spark, revocation_worklist(tables, **policy), target)


def consolidate_assignments(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Consolidate the assignments under ``location`` and publish them."""
    target = target or default_target(spark, location, "consolidated_assignments")
    check_target(location, target)
    return publish_consolidated(spark, load_tables(spark, location), target)


def write_revocation_worklist(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Build the revocation worklist for the tables under ``location`` and publish it."""
    target = target or default_target(spark, location, "revocation_worklist")
    check_target(location, target)
    return publish_worklist(spark, load_tables(spark, location), target)
