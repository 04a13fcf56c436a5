"""What travels between tasks: ids and dates, and each row as few times as possible."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from grantlens.model import ASSIGNMENTS, TYPED_SCHEMAS
from grantlens.operators.audits import (
    apps_with_active_holder, dormant_access_rows, leaver_access_rows, mover_access_rows)
from grantlens.operators.breakdowns import revocation_worklist
from grantlens.sources.tables import load_tables
from grantlens.sources.writers import write_dataset
from grantlens.streaming.ingest import compact, read_ingested_stream


@pytest.mark.parametrize("audit", [leaver_access_rows, dormant_access_rows, mover_access_rows, revocation_worklist])
def test_catalog_texts_are_added_after_the_join_to_the_roster(spark, sf_small, audit):
    plan = audit(load_tables(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "entitlement_id" in last_join and "employee_id" not in last_join


def test_holders_are_sought_without_a_table_of_all_pairs(spark, sf_small):
    plan = apps_with_active_holder(load_tables(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("employee_id" in keys for keys in grouped)


def test_streamed_rows_are_brought_together_once(spark, tmp_path):
    day, later = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    clean = [(1, 1, day, None), (1, 2, day, later)]
    conflicts = [(2, 1, day, None), (2, 1, day, later), (2, 2, day, day), (2, 2, day, later), (2, 3, day, day), (2, 3, later, day)]
    for i in range(2):    # everything arrives twice
        rows = spark.createDataFrame(clean + conflicts, TYPED_SCHEMAS[ASSIGNMENTS])
        write_dataset(rows, str(tmp_path / "_changes" / f"batch_id={i}"))
    table = read_ingested_stream(spark, str(tmp_path))
    assert table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, table.collect())) == clean
    assert sorted(map(tuple, compact(spark, str(tmp_path), str(tmp_path / "out")).collect())) == clean
    assert spark.read.parquet(os.path.join(tmp_path, "out", "_quarantine")).count() == len(conflicts)
