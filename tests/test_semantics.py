"""Review semantics on small tables built here (made-up rows for the test), with the
odd cases written out: date texts, the dormancy boundary, exact status matching,
the mover exemption, role thresholds, rounding and empty results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantlens.functions.dates import parse_date
from grantlens.functions.text import coverage_text
from grantlens.model import RAW_SCHEMAS
from grantlens.operators import audits, roles, summary
from grantlens.sources.tables import tables_from_raw

D = dt.date


def _bundle(spark, employees, applications, entitlements, assignments):
    raw = {
        "employees": spark.createDataFrame(employees, RAW_SCHEMAS["employees"]),
        "applications": spark.createDataFrame(applications, RAW_SCHEMAS["applications"]),
        "entitlements": spark.createDataFrame(entitlements, RAW_SCHEMAS["entitlements"]),
        "access_assignments": spark.createDataFrame(assignments, RAW_SCHEMAS["access_assignments"]),
    }
    return tables_from_raw(raw)


DATE_CASES = [
    ("2026-03-05", D(2026, 3, 5)),
    ("2026-03-05 14:22:10", D(2026, 3, 5)),
    ("2026-03-05T08:00:00Z", D(2026, 3, 5)),
    ("2024-02-29", D(2024, 2, 29)),
    ("", None), ("unknown", None), ("N/A", None), ("null", None), ("TBD", None),
    ("0000-00-00", None), ("31/12/2025", None), ("2025-02-30", None), ("2026-13-01", None),
    ("2026-3-05", None), (" 2026-03-05", None), ("2026-03", None), (None, None),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r["d"] for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [d for _, d in DATE_CASES]


@pytest.fixture(scope="module")
def review(spark):
    employees = [  # made-up roster
        (1, "Ann Lee", "Sales", "Rep", "active", "2020-01-01", None),
        (2, "Bo Chen", "Sales", "Rep", "leaver", "2020-01-01", "2026-01-31"),
        (3, "Cy Ortiz", "Sales", "Rep", "mover", "2020-01-01", None),
        (4, "Di Park", "Sales", "Rep", "Active", "2020-01-01", None),
        (5, "Ed Stone", "Sales", "Rep", "mover ", "2020-01-01", None),
        (6, "Flo Wu", "Finance", "Analyst", "leaver", "2020-01-01", None),
    ]
    applications = [
        (1000, "Chat", "IT Ops", "2020-01-01", "active"),
        (1001, "Ledger", "Finance", "2020-01-01", "active"),
        (1002, "CRM", "Sales", "2020-01-01", "retired"),
        (1003, "Wiki", "it ops", "2020-01-01", "active"),
        (1004, "Unowned", None, "2020-01-01", "active"),
    ]
    entitlements = [
        (200000, 1000, "Chat - User"), (200001, 1001, "Ledger - User"), (200002, 1002, "CRM - User"),
        (200003, 1003, "Wiki - User"), (200004, 1004, "Unowned - User"), (200005, 9999, "Ghost - User"),
    ]
    assignments = [
        (1, 200000, "2020-01-01", "2026-03-05"),   # exactly 180 days: dormant
        (1, 200002, "2020-01-01", "2026-03-06"),   # 179 days: not dormant
        (2, 200000, "2020-01-01", None),           # never used: not dormant
        (2, 200001, "2020-01-01", "2026-02-15"),   # used after leaving
        (2, 200001, "2020-01-01", "2026-02-15"),   # exact repeat
        (3, 200000, "2020-01-01", "2026-08-01"),   # mover on an exempt owner
        (3, 200001, "2020-01-01", "2026-08-01"),   # mover, other owner: creep
        (3, 200002, "2020-01-01", "2026-08-01"),   # mover, own department
        (3, 200003, "2020-01-01", "2026-08-01"),   # owner 'it ops' is not exempt
        (3, 200004, "2020-01-01", "2026-08-01"),   # NULL owner never matches
        (4, 200001, "2020-01-01", "2025-01-01"),   # 'Active' is not active; dormant
        (5, 200001, "2020-01-01", "junk"),         # 'mover ' is not a mover
        (6, 200005, "2020-01-01", "2026-10-01"),   # unknown entitlement; future use
        (77, 200000, "2020-01-01", "2020-01-01"),  # no HR record; dormant
    ]
    return _bundle(spark, employees, applications, entitlements, assignments)


def test_dormancy_boundary(review):
    got = sorted((r.employee_id, r.entitlement_name, r.days_inactive) for r in audits.dormant_access(review).collect())
    assert got == [(1, "Chat - User", 180), (2, "Ledger - User", 198), (2, "Ledger - User", 198),
                   (4, "Ledger - User", 608)]
    assert summary.dormant_assignments(review).first()[0] == 5  # the orphan row counts too


def test_leavers_and_counts(review):
    rows = audits.leaver_access(review).collect()
    assert [r.employee_id for r in rows] == [2, 2, 2]  # repeats kept, orphan entitlement dropped
    assert summary.leavers_with_access(review).first()[0] == 2  # people, any entitlement
    after = audits.leaver_access_after_leave(review).collect()
    assert [(r.employee_id, r.days_after_leave) for r in after] == [(2, 15), (2, 15)]
    assert summary.active_employees(review).first()[0] == 1
    assert summary.total_employees(review).first()[0] == 6


def test_mover_exemption(review):
    got = sorted(r.app_name for r in audits.mover_access(review).collect())
    assert got == ["Ledger", "Wiki"]
    assert summary.mover_issue_count(review).first()[0] == 2


def test_unused_applications(review):
    got = [r.app_id for r in audits.unused_applications(review).collect()]
    assert got == [1001, 1003, 1004]  # only employee 1 is active: Chat and the retired CRM are used


def test_coverage_text_rounding(spark):
    df = spark.createDataFrame([(1, 16), (7, 10), (0, 3), (2, 3)], "k bigint, n bigint")
    got = [r[0] for r in df.select(coverage_text("k", "n")).collect()]
    assert got == ["1 / 16 employees (6.2%)", "7 / 10 employees (70.0%)",
                   "0 / 3 employees (0.0%)", "2 / 3 employees (66.7%)"]


def _roster(n, dept, start):
    return [(start + i, f"Person {i}", dept, "Staff", "active", "2020-01-01", None) for i in range(n)]


def test_role_threshold_and_zero_coverage(spark):
    employees = _roster(10, "Ops", 1) + _roster(10, "Lab", 100)
    apps = [(1000, "Tool", "Ops", "2020-01-01", "active")]
    ents = [(200000, 1000, "Tool - A"), (200001, 1000, "Tool - B"), (200002, 1000, "Tool - C"),
            (200003, 1000, "Tool - A")]  # a second id carrying the name Tool - A
    grants = []
    grants += [(1 + i, 200000, "2020-01-01", "2026-08-01") for i in range(7)]        # 7/10 hold A
    grants += [(1 + 6, 200003, "2020-01-01", "2026-08-01")]                          # same person, second id
    grants += [(1 + i, 200001, "2020-01-01", "2026-08-01") for i in range(3, 10)]    # 7/10 hold B
    grants += [(1 + i, 200002, "2020-01-01", "2026-08-01") for i in range(6)]        # 6/10 hold C
    grants += [(100 + i, 200000, "2020-01-01", "2026-08-01") for i in range(3)]      # Lab: 3/10
    t = _bundle(spark, employees, apps, ents, grants)
    cov = {(r.department, r.entitlement_name): r.holders for r in roles.entitlement_coverage(t).collect()}
    assert cov[("Ops", "Tool - A")] == 7
    mined = roles.mine_roles(t, 0.7).collect()
    assert len(mined) == 1
    assert mined[0].entitlements_included == "Tool - A, Tool - B"
    assert mined[0].employees_covered == "4 / 10 employees (40.0%)"
    gaps = roles.role_gap_analysis(t, 0.7).collect()
    assert len(gaps) == 3 + 3  # three lack A, three lack B
    none = roles.mine_roles(t, 0.95)
    assert none.count() == 0
    assert none.columns == ["department", "proposed_role_name", "entitlements_included", "employees_covered"]
    low = {r.department: r.covered_employees for r in roles.role_coverage(t, 0.6).collect()}
    assert low["Ops"] == 3  # A, B and C are all held only by persons 3 to 5


def _python_rule(text):
    """The date rule written out in plain Python, for comparison."""
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]):
        return None
    try:
        return D(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def test_date_rule_against_brute_force(spark):
    import random
    rng = random.Random(11)
    pieces = ["", " ", "T08:00:00Z", " 14:22:10", "x", "-01"]
    texts = []
    for _ in range(2000):
        y = rng.choice([rng.randint(1900, 2100), rng.randint(1000, 9999)])
        m = rng.randint(0, 13)
        d = rng.randint(0, 32)
        sep = rng.choice(["-", "-", "-", "/", "."])
        width = rng.choice([2, 2, 2, 1])
        texts.append(f"{y:04d}{sep}{m:0{width}d}-{d:02d}{rng.choice(pieces)}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [_python_rule(t) for t in texts]
