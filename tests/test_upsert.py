"""Incremental upsert: any split and order of deliveries, and a delivery applied again
after a stop, give the table that consolidation of the whole table gives."""

from __future__ import annotations

import os
import shutil
import tempfile

from grantlens.operators.breakdowns import consolidated_assignments
from grantlens.plans import upsert
from grantlens.sources.tables import load_tables, read_raw

from compare import assert_same
from table_folders import data_root


def _table(spark):
    return os.path.join(tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.checkpoint.dir")), "t")


def test_split_order_and_replay(spark):
    location = os.path.join(data_root(), "odd")
    raw = read_raw(spark, location, "access_assignments")
    expected = consolidated_assignments(load_tables(spark, location)).toPandas()
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=7)
    table = _table(spark)
    order = [2, 0, 1]
    for i in order[:2]:
        upsert.apply_delivery(spark, table, parts[i], f"delivery-{i}")
    # Submitted again after a stop: recognised and skipped.
    upsert.apply_delivery(spark, table, parts[order[1]], f"delivery-{order[1]}")
    upsert.apply_delivery(spark, table, parts[order[2]], f"delivery-{order[2]}")
    upsert.apply_delivery(spark, table, parts[order[0]], f"delivery-{order[0]}")
    assert upsert.current_commit(table)["version"] == 3
    assert_same(upsert.read_table(spark, table), expected)


def test_stopped_attempt_leaves_previous_version(spark):
    location = os.path.join(data_root(), "odd")
    raw = read_raw(spark, location, "access_assignments")
    table = _table(spark)
    upsert.apply_delivery(spark, table, raw, "all")
    before = upsert.read_table(spark, table).toPandas()
    # An attempt that wrote its snapshot but stopped before committing is invisible.
    raw.limit(10).write.parquet(os.path.join(table, "v=2"))
    assert upsert.current_commit(table)["version"] == 1
    assert_same(upsert.read_table(spark, table), before)
    upsert.apply_delivery(spark, table, raw, "all-again")
    doubled = upsert.read_table(spark, table).toPandas()
    assert len(doubled) == len(before)
    assert doubled["source_rows"].sum() == before["source_rows"].sum() * 2


def test_files_added_between_runs_are_applied_once(spark):
    location = os.path.join(data_root(), "odd")
    raw = read_raw(spark, location, "access_assignments")
    source = os.path.join(os.path.dirname(_table(spark)), "incoming")
    table = _table(spark)
    first, second = raw.randomSplit([0.6, 0.4], seed=3)
    first.write.parquet(source)
    upsert.upsert_new_files(spark, table, source)
    second.write.mode("append").parquet(source)
    upsert.upsert_new_files(spark, table, source)
    got = upsert.upsert_new_files(spark, table, "file://" + source)
    assert upsert.current_commit(table)["version"] == 2
    assert_same(got, consolidated_assignments(load_tables(spark, location)).toPandas())


def test_copied_and_renamed_files_count_once(spark):
    raw = read_raw(spark, os.path.join(data_root(), "odd"), "access_assignments").limit(500).repartition(1)
    source = os.path.join(os.path.dirname(_table(spark)), "incoming")
    table = _table(spark)
    raw.write.parquet(source)
    before = upsert.upsert_new_files(spark, table, source).toPandas()
    (name,) = [f for f in os.listdir(source) if f.endswith(".parquet")]
    shutil.copy(os.path.join(source, name), os.path.join(source, "again.parquet"))
    os.utime(os.path.join(source, name), (1, 1))
    assert_same(upsert.upsert_new_files(spark, table, source), before)
    # one more employee touches one bucket
    folders = upsert.current_commit(table)["buckets"]
    upsert.apply_delivery(spark, table, raw.limit(1), "one row")
    now = upsert.current_commit(table)["buckets"]
    assert sum(now[b] != folders[b] for b in folders) == 1
