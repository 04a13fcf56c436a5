"""Generate a synthetic access dataset and write its four tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grantlens.config import AS_OF, SEED
from grantlens.model import TABLE_NAMES
from grantlens.operators import synth
from grantlens.plans.publish import check_target, default_target, publish
from grantlens.sources.writers import run_concurrently
from grantlens.sources.tables import load_applications, load_employees

EMPLOYEES = 300   # of a synthetic dataset unless its size is given


def size_like(employees: DataFrame) -> int:
    """Employees to generate for a dataset as large as ``employees``: its row count,
    rounded down to a multiple of ten so the status split is exact."""
    return max(10, employees.count() // 10 * 10)


def write_synthetic(spark: SparkSession, employees: DataFrame, applications: DataFrame, n: int,
                    seed: int, target: str) -> DataFrame:
    """Generate and write the four tables under ``target``; return
    ``(table_name, row_count)`` counted from the written data.

    Employees and applications are written first (concurrently) and the later tables
    are generated from the written ones, so no generation step runs twice and each
    table's lineage starts at a stored dataset.
    """
    path = {name: os.path.join(target, name) for name in TABLE_NAMES}
    emp, apps = run_concurrently([
        lambda: publish(spark, synth.synth_employees(employees, n, seed), path["employees"]),
        lambda: publish(spark, synth.synth_applications(applications, employees, seed), path["applications"]),
    ])
    ents = publish(spark, synth.synth_entitlements(apps, seed), path["entitlements"])
    grants = publish(spark, synth.synth_assignments(emp, apps, ents, seed, AS_OF), path["access_assignments"])
    written = {"employees": emp, "applications": apps, "entitlements": ents, "access_assignments": grants}
    rows = run_concurrently([(lambda name=name: (name, written[name].count())) for name in TABLE_NAMES])
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def synthesize_access_tables(spark: SparkSession, location: str, n: int = EMPLOYEES, seed: int = SEED,
                             target: str | None = None) -> DataFrame:
    """Synthesize ``n`` employees with their
    catalog and grants, vocabularies taken from ``location``, and write them."""
    target = target or default_target(spark, location, "synthetic")
    check_target(location, target)
    employees = load_employees(spark, location)
    applications = load_applications(spark, location)
    return write_synthetic(spark, employees, applications, n, seed, target)
