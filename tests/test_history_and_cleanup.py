"""What the cleanup and role jobs write, and bundles against all subsets of small holdings."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grantlens.model import DELIVERIES, RAW_SCHEMAS, TYPED_SCHEMAS
from grantlens.operators.history import access_on_days, access_risk_trend, access_state_history
from grantlens.plans.bundles import cover_access_with_roles, mine_access_bundles
from grantlens.plans.cleanup import access_cleanup, adopt_business_roles
from grantlens.sources.tables import read_raw

from table_folders import data_root


def _folder(spark):
    return tempfile.mkdtemp(prefix="cleanup-", dir=spark.conf.get("spark.checkpoint.dir"))


def _write(spark, folder, held, departments):
    """Tables in which employee i of departments[i] holds the names in held[i]."""
    names = sorted({n for names in held for n in names})
    tables = {
        "employees": [(i, f"n{i}", d, "x", "active", "2020-01-01", None) for i, d in enumerate(departments)],
        "applications": [(1, "app", "IT Ops", "2020-01-01", "active")],
        "entitlements": [(i, 1, n) for i, n in enumerate(names)],
        "access_assignments": [(i, names.index(n), "2020-01-01", None) for i, ns in enumerate(held) for n in ns]}
    for name, found in tables.items():
        spark.createDataFrame(found, RAW_SCHEMAS[name]).write.parquet(os.path.join(folder, name))


def test_cleanup_splits_the_assignments(spark):
    location, target = os.path.join(data_root(), "odd"), _folder(spark)
    counts = {r.position: r for r in access_cleanup(spark, location, target).collect()}
    assert counts[6].value_after == 0 and counts[5].value_after >= counts[5].value_before
    held = read_raw(spark, location, "access_assignments")
    kept, revoked = (spark.read.parquet(os.path.join(target, n)) for n in ("kept", "revoked"))
    assert kept.columns == held.columns
    both = kept.unionAll(revoked.select(held.columns))
    assert both.exceptAll(held).isEmpty() and held.exceptAll(both).isEmpty()
    assert revoked.where("not (leaver or dormant or mover_creep)").isEmpty()


def test_members_keep_every_name(spark):
    folder, target = _folder(spark), _folder(spark)
    _write(spark, folder, [["a", "b", "c"], ["a", "b"], ["a"], [], ["d"]], ["X", "X", "X", None, "Y"])
    found = {r.department: tuple(r)[1:] for r in adopt_business_roles(spark, folder, 0.6, target).collect()}
    assert found == {"X": ("X Business Role", 2, 4, 2), "Y": ("Y Business Role", 1, 1, 0)}
    direct = spark.read.parquet(os.path.join(target, "direct_grants"))
    assert {(r.employee_id, r.entitlement_name) for r in direct.collect()} == {(0, "c"), (2, "a")}


@pytest.mark.parametrize("share", [0.05, 0.25, 0.5])
def test_bundles_against_all_subsets(spark, share):
    held = [set("abc"), set("abc"), set("ab"), set("cd"), set("cd"), set("abcd"), set("e"), set()]
    departments = ["X", "Y", None, "X", "X", "Z", "X", "Y"]
    folder = _folder(spark)
    _write(spark, folder, held, departments)
    expected = set()
    for size in range(2, 6):
        for bundle in combinations("abcde", size):
            who = [i for i, names in enumerate(held) if names >= set(bundle)]
            if who and len(who) / len(held) >= share and set.intersection(*[held[i] for i in who]) == set(bundle):
                expected.add((bundle, len(who), len(who) / len(held), len({departments[i] for i in who} - {None})))
    found = mine_access_bundles(spark, folder, share, _folder(spark)).collect()
    assert {(tuple(r.entitlements), r.holders, r.share, r.departments) for r in found} == expected
    assert len(found) == len(expected)


def test_bundles_of_no_holdings(spark):
    folder = _folder(spark)
    _write(spark, folder, [[]], ["X"])
    assert mine_access_bundles(spark, folder, target=_folder(spark)).isEmpty()


def test_trend_of_one_pair(spark):
    """A use that turns dormant, a late row with an older use, and a use that ends dormancy."""
    day = dt.date
    employees = spark.createDataFrame([(1, "n", "X", "x", "leaver", None, day(2026, 2, 10))], TYPED_SCHEMAS["employees"])
    sent = [(1, day(2026, 1, 1), 1, 7, None, day(2025, 12, 31)), (2, day(2026, 2, 1), 2, 7, None, None),
            (3, day(2026, 3, 1), 1, 7, None, day(2025, 1, 1)), (4, day(2026, 4, 1), 1, 7, None, day(2026, 3, 31))]
    deliveries = spark.createDataFrame(sent + sent[:1], TYPED_SCHEMAS[DELIVERIES])
    found = access_risk_trend(employees, deliveries, dormant_days=30)
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 0, 0), (2, 1, 0), (2, 1, 1), (2, 0, 1)]
    assert access_risk_trend(employees, deliveries.where(F.lit(False))).isEmpty()


def test_many_shared_names_are_one_bundle(spark):
    names = [f"name {i:02}" for i in range(70)]    # more than one mask holds
    folder = _folder(spark)
    _write(spark, folder, [names] * 20 + [["other"]], ["A"] * 10 + ["B"] * 10 + [None])
    found = mine_access_bundles(spark, folder, target=_folder(spark)).collect()
    assert [(r.entitlements, r.holders, r.departments) for r in found] == [(names, 20, 2)]


def _roles_by_hand(held, bundles):
    left, chosen = [set(names) for names in held], []
    while True:
        best = []
        for names in bundles:
            members = [i for i, all_names in enumerate(held) if names <= all_names and len(names & left[i]) > 1]
            replaced = sum(len(names & left[i]) for i in members)
            best.append((len(members) - replaced, sorted(names), members, replaced))
        if not best or min(best)[0] >= 0:
            return chosen, left
        saved, names, members, replaced = min(best)
        chosen.append((names, members, replaced, -saved))
        for i in members:
            left[i] -= set(names)


@pytest.mark.parametrize("seed", [1, 2])
def test_roles_cover_access_as_chosen_by_hand(spark, seed):
    draw = random.Random(seed)
    jobs = [set(draw.sample("abcdefgh", 4)) for _ in range(4)]
    held = [set().union(*draw.sample(jobs, draw.choice([1, 2]))) | set(draw.sample("ijkl", 1)) for _ in range(40)]
    folder, target = _folder(spark), _folder(spark)
    _write(spark, folder, held, ["A"] * 40)
    bundles = [set(r.entitlements) for r in mine_access_bundles(spark, folder, 0.05, _folder(spark)).collect()]
    roles, left = _roles_by_hand(held, bundles)
    got = cover_access_with_roles(spark, folder, 0.05, target).collect()
    assert [tuple(r) for r in got] == [(i, n, len(m), replaced, saved) for i, (n, m, replaced, saved) in enumerate(roles, 1)]
    written = {n: {tuple(r) for r in spark.read.parquet(os.path.join(target, n)).collect()} for n in ("memberships", "direct_grants")}
    assert written["memberships"] == {(i, m) for i, role in enumerate(roles, 1) for m in role[1]}
    direct = {(r[0], r[-1]) for r in written["direct_grants"]}
    assert direct >= {(i, name) for i, names in enumerate(left) for name in names}
    by_role = {(m, name) for names, members, _, _ in roles for m in members for name in names}
    assert direct | by_role == {(i, name) for i, names in enumerate(held) for name in names} and not direct & by_role


def _deliveries(spark, seed, n=300):
    """Made-up deliveries in no order, with repeats and dates that denote none."""
    draw, start = random.Random(seed), dt.date(2026, 1, 1)
    some_day = lambda: draw.choice([None, start + dt.timedelta(days=draw.randrange(-250, 60))])
    rows = [(1, start + dt.timedelta(days=7 * draw.randrange(9)), draw.randrange(12), draw.randrange(6), some_day(), some_day())
            for _ in range(n)]
    return spark.createDataFrame(rows + rows[:40], TYPED_SCHEMAS[DELIVERIES]).repartition(4), rows


def test_state_on_any_day_matches_a_replay(spark):
    deliveries, rows = _deliveries(spark, 3)
    days = [dt.date(2025, 12, 31) + dt.timedelta(days=n) for n in (0, 1, 8, 20, 57, 58, 400)]
    want = set()
    for day in days:
        for pair in {r[2:4] for r in rows if r[1] <= day}:
            known = [r for r in rows if r[1] <= day and r[2:4] == pair]
            want.add((day, *pair, min((r[4] for r in known if r[4]), default=None), max((r[5] for r in known if r[5]), default=None)))
    found = access_on_days(access_state_history(deliveries), spark.createDataFrame([(d,) for d in days], "day date")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
