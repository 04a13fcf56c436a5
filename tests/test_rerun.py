"""Running a packaged job again on the same tables resumes or replaces: streams pick up
from their checkpoint without repeating findings, the upsert skips a delivery it has
applied, and published datasets are replaced, not appended to."""

from __future__ import annotations

import os

from grantlens import jobs
from grantlens.operators import audits
from grantlens.sources.tables import load_tables

from compare import assert_same, rows
from table_folders import data_root


def test_stream_job_rerun_repeats_nothing(spark):
    location = os.path.join(data_root(), "sf0.001")
    first = jobs.stream_leaver_access(spark, location).toPandas()
    second = jobs.stream_leaver_access(spark, location)
    assert_same(second, first)
    assert_same(second, audits.leaver_access_rows(load_tables(spark, location)).toPandas())


def test_upsert_job_rerun_applies_once(spark):
    location = os.path.join(data_root(), "sf0.001")
    first = jobs.upsert_assignments_incremental(spark, location).toPandas()
    second = jobs.upsert_assignments_incremental(spark, location)
    assert_same(second, first)
    assert_same(second, jobs.consolidate_assignments(spark, location).toPandas())


def test_publishing_job_rerun_replaces(spark):
    location = os.path.join(data_root(), "sf0.001")
    first = rows(jobs.run_audit_queries(spark, location).toPandas())
    second = rows(jobs.run_audit_queries(spark, location).toPandas())
    assert first == second
