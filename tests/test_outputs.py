"""Report widths against a brute-force rendering, loader and writer round trips in
every format, approximate counts within tolerance, and the ingest quarantine."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from grantlens.model import TABLE_NAMES
from grantlens.operators import breakdowns, report, roles
from grantlens.sources.tables import load_tables
from grantlens.sources.writers import write_tables

from compare import assert_same, rows
from table_folders import data_root


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, os.path.join(data_root(), "odd"))


def _folder(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.conf.get("spark.checkpoint.dir"))


def _is_date(text) -> bool:
    try:
        return bool(dt.datetime.strptime((text or "")[:10], "%Y-%m-%d"))
    except ValueError:
        return False


def _render(v) -> str:
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return ""
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int,)) and v == 0:
        return ""
    if isinstance(v, (dt.date, pd.Timestamp)):
        return v.strftime("%Y-%m-%d")
    return str(v)


def test_column_widths_brute_force(odd):
    got = {(r.section, r.column_name): (r.max_length, r.width)
           for r in report.report_column_widths(odd).collect()}
    for s in report.SECTIONS:
        collected = s.build(odd).collect()
        for col in s.build(odd).columns:
            header = s.headers.get(col, col)
            longest = max([len(header)] + [len(_render(r[col])) for r in collected])
            assert got[(s.name, header)] == (longest, max(longest + 4, 12)), (s.name, col)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_and_load_round_trip(spark, odd, fmt):
    target = _folder(spark, "tables-")
    counts = {r.table_name: r.row_count for r in write_tables(spark, odd, target, fmt).collect()}
    # Raw copies in the same format, with dates still text, read back by the loaders.
    raw_target = _folder(spark, "raw-")
    for name in TABLE_NAMES:
        writer = odd.raw[name].write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                                    ignoreTrailingWhiteSpace="false")
        writer.save(os.path.join(raw_target, name))
    loaded = load_tables(spark, raw_target, fmt)
    for name in TABLE_NAMES:
        assert counts[name] == odd.table(name).count()
        assert rows(loaded.table(name).toPandas()) == rows(odd.table(name).toPandas()), name


def test_approximate_counts_within_tolerance(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    exact = roles.entitlement_coverage(t).select("department", "entitlement_name", "holders")
    est = breakdowns.approx_entitlement_coverage(t)
    joined = est.join(exact, ["department", "entitlement_name"], "full").toPandas()
    assert joined["holders"].notna().all() and joined["holders_estimate"].notna().all()
    assert ((joined["holders_estimate"] - joined["holders"]).abs() <= 0.05 * joined["holders"]).all()
    apps = breakdowns.application_risk_summary(t).where(F.col("active_holders") > 0)
    est_apps = breakdowns.approx_active_users_per_application(t)
    j = est_apps.join(apps.select("app_id", "active_holders"), "app_id", "full").toPandas()
    assert j["active_holders"].notna().all() and j["active_users_estimate"].notna().all()
    assert ((j["active_users_estimate"] - j["active_holders"]).abs() <= 0.05 * j["active_holders"]).all()


def test_catalog_tables_and_report_dict(spark, odd):
    for name in TABLE_NAMES:
        odd.raw[name].createOrReplaceTempView(name)
    from grantlens.sources import load_catalog_tables
    t = load_catalog_tables(spark)
    for name in TABLE_NAMES:
        assert rows(t.table(name).toPandas()) == rows(odd.table(name).toPandas())
    sections = report.build_report(t)
    assert list(sections) == [s.name for s in report.SECTIONS]
    assert sections["Summary"].columns == ["Metric", "Count / Value", "Risk Level", "Description"]
