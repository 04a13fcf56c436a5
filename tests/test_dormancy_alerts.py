"""Alerts on the day a grant turns dormant."""

from __future__ import annotations

import datetime as dt
import os
import random

from grantlens.model import DELIVERIES, RAW_SCHEMAS
from grantlens.streaming import dormancy

START = dt.date(2026, 1, 1)


def _by_hand(rows, as_of, dormant_days):
    """Look at every pair on every day."""
    found = set()
    for pair in {r[2:4] for r in rows}:
        before = False
        for n in range((as_of - START).days + 1):
            day = START + dt.timedelta(days=n)
            last = max((r[5] for r in rows if r[2:4] == pair and r[1] <= day and r[5]), default=None)
            dormant = last is not None and (day - dt.date.fromisoformat(last)).days >= dormant_days
            if dormant and not before:
                found.add((*pair, day, dt.date.fromisoformat(last)))
            before = dormant
    return found


def test_alerts_over_two_runs_match_a_look_at_every_day(spark, tmp_path, monkeypatch):
    """Made-up deliveries for many employees, more than one of them in each group of the state."""
    monkeypatch.setattr(dormancy, "GROUPS", 3)
    draw = random.Random(5)
    use = lambda day: draw.choice([None, str(day - dt.timedelta(days=draw.randrange(60)))])
    rows = []
    for k in range(8):
        day = START + dt.timedelta(days=10 * k)
        rows += [(k, day, draw.randrange(12), draw.choice([1, 2, None]), None, use(day)) for _ in range(25)]
    location, folder = str(tmp_path / "in"), str(tmp_path / "alerts")
    for part, as_of in ((rows[:100], START + dt.timedelta(days=35)), (rows[100:], START + dt.timedelta(days=120))):
        (spark.createDataFrame(part + part[:9], RAW_SCHEMAS[DELIVERIES]).coalesce(1)
         .write.mode("append").parquet(os.path.join(location, DELIVERIES)))
        got = dormancy.alert_until(spark, location, folder, as_of, 30).collect()
        seen = [r for r in rows if r[1] <= as_of]
        assert {tuple(r) for r in got} == _by_hand(seen, as_of, 30) and len(got) == len(set(got))


def test_state_is_kept_by_group_not_by_employee(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dormancy, "GROUPS", 3)
    rows = [(1, START, n, 7, None, "2025-12-31") for n in range(500)]
    spark.createDataFrame(rows, RAW_SCHEMAS[DELIVERIES]).write.parquet(str(tmp_path / DELIVERIES))
    dormancy.end_day(spark, str(tmp_path / "ticks"), START)
    query = dormancy.start_alerts(spark, str(tmp_path), str(tmp_path / "ticks"), str(tmp_path / "out"),
                                  str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 3
