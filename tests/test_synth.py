"""Synthetic data: exact counts, shares within tolerance, vocabularies from the real
tables, no integrity findings, and the same rows at any partition count."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grantlens.model import AccessTables
from grantlens.operators import integrity, synth
from grantlens.sources.tables import load_applications, load_employees

from table_folders import data_root

N = 10_000


@pytest.fixture(scope="module")
def generated(spark):
    location = os.path.join(data_root(), "sf0.01")
    employees = load_employees(spark, location)
    applications = load_applications(spark, location)
    tables = synth.synthesize(employees, applications, N, seed=7)
    return employees, applications, {k: v.cache() for k, v in tables.items()}


def test_sizes_and_status_split(generated):
    _, _, t = generated
    emp = t["employees"].toPandas()
    assert len(emp) == N and sorted(emp["employee_id"]) == list(range(1, N + 1))
    assert emp["status"].value_counts().to_dict() == {"active": 8000, "leaver": 1000, "mover": 1000}
    assert t["applications"].count() == 25
    assert 50 <= t["entitlements"].count() <= 100
    leavers = emp[emp["status"] == "leaver"]
    gap = (leavers["leave_date"] - leavers["hire_date"]).map(lambda d: d.days)
    assert gap.between(100, 500).all()
    assert emp.loc[emp["status"] != "leaver", "leave_date"].isna().all()


def test_vocabularies_come_from_the_tables(generated):
    employees, applications, t = generated
    emp = t["employees"]
    real_depts = {r[0] for r in employees.where(F.col("name").isNotNull() & F.col("job_title").isNotNull())
                  .select("department").distinct().collect() if r[0] is not None}
    assert {r[0] for r in emp.select("department").distinct().collect()} <= real_depts
    real_apps = {r[0] for r in applications.select("app_name").collect()}
    assert {r[0] for r in t["applications"].select("app_name").collect()} <= real_apps
    apps = t["applications"].toPandas().set_index("app_id")
    assert set(apps.index[apps["status"] == "retired"]) == set(synth.RETIRED_APP_IDS)
    assert set(apps.index[apps["owner_department"] == synth.SHARED_OWNER]) == set(synth.SHARED_APP_IDS)


def test_grant_rates(generated):
    _, _, t = generated
    aa = t["access_assignments"].toPandas()
    emp = t["employees"].toPandas().set_index("employee_id")
    assert not aa.duplicated(["employee_id", "entitlement_id"]).any()
    assert (aa["granted_date"].values == emp.loc[aa["employee_id"], "hire_date"].values).all()
    back = aa["last_used_date"].map(lambda d: (synth.AS_OF - d).days)
    stale = back >= 185
    assert back[~stale].between(1, 60).all() and back[stale].between(185, 400).all()
    assert abs(stale.mean() - synth.STALE_PROBABILITY) < 0.03


def test_no_integrity_findings(generated):
    _, _, t = generated
    raw = {k: v.select(*[F.col(c).cast("string") if c.endswith("_date") else F.col(c) for c in v.columns])
           for k, v in t.items()}
    bundle = AccessTables(t["employees"], t["applications"], t["entitlements"], t["access_assignments"], raw=raw)
    assert integrity.duplicate_keys(bundle).count() == 0
    assert integrity.orphan_rows(bundle).count() == 0
    nulls = integrity.null_violations(bundle).where(F.col("null_rows") > 0).collect()
    assert nulls == []


def test_same_rows_at_any_partitioning(spark, generated):
    employees, applications, t = generated
    before = t["access_assignments"].toPandas().sort_values(["employee_id", "entitlement_id"]).reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = synth.synthesize(employees.repartition(5), applications.repartition(2), N, seed=7)
        after = again["access_assignments"].toPandas().sort_values(
            ["employee_id", "entitlement_id"]).reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before.equals(after)
