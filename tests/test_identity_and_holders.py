"""Accounts of one person against comparing all names, and holder counts for new groupings."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grantlens.model import RAW_SCHEMAS
from grantlens.operators.holders import access_profiles, count_holders, holder_count_cube
from grantlens.sources.tables import load_tables, tables_from_raw

from table_folders import data_root


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(employees, assignments, max_edits):
    held, groups = defaultdict(set), defaultdict(list)
    for r in assignments:
        held[r[0]].add(r[1])
    for r in employees:
        name = " ".join((r[1] or "").lower().split())
        if name and r[2] is not None and r[3] is not None:
            groups[r[2], r[3]].append((r[0], name))
    found = set()
    for people in groups.values():
        for (i, a), (j, b) in combinations(sorted(people), 2):
            if abs(len(a) - len(b)) <= max_edits and (n := _edits(a, b)) <= max_edits:
                found.add((i, j, n, len(held[i] & held[j])))
    return found


def _tables(spark, employees, assignments, applications=(), entitlements=()):
    found = {"employees": employees, "applications": applications, "entitlements": entitlements, "access_assignments": assignments}
    return tables_from_raw({n: spark.createDataFrame(list(rows), RAW_SCHEMAS[n]) for n, rows in found.items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_groups_from_the_summary(spark, scratch, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    path = os.path.join(scratch, f"profiles-{folder}")
    access_profiles(t).write.parquet(path)
    area = F.when(F.col("department").isin("Sales", "Marketing"), "market").otherwise("other")
    own = F.col("department").eqNullSafe(F.col("owner_department"))
    found = count_holders(spark.read.parquet(path), area=area, own=own)
    detail = (t.access_assignments.join(t.catalog(), "entitlement_id").join(t.employees, "employee_id")
              .groupBy(area.alias("area"), own.alias("own"))
              .agg(F.count_distinct("employee_id"), F.count_distinct("employee_id", "entitlement_id")))
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in detail.collect()}


def test_cube_without_access_has_a_grand_total(spark, scratch):
    path = os.path.join(scratch, "no-profiles")
    access_profiles(_tables(spark, [], [])).write.parquet(path)
    assert [tuple(r) for r in holder_count_cube(spark.read.parquet(path)).collect()] == [([], None, None, None, None, 0, 0)]
