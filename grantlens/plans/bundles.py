"""Entitlements that many employees hold together, and the roles that make best use of them.

A set of names is complete if no further name is held by all of its holders.  Complete sets
are found directly, without listing their subsets: a set is extended by one name at a time,
and at once completed by every name that its remaining holders share.  An extension counts
only if that adds no name that comes before the new one, so each set is found once.

Names that too few people hold are left out first.  At most (names per employee) / (smallest
share) remain, so what an employee holds of them fits in a few bit masks, and employees with
the same masks are counted together.  These patterns stay distributed.  The search and the
choice of roles send the current sets to them and add up what comes back, so the calling
process holds sets of names and their counts, never people.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlens.config import BUNDLE_SHARE
from grantlens.model import ACTIVE
from grantlens.operators.roles import active_holdings
from grantlens.plans.publish import check_target, default_target, publish
from grantlens.sources.tables import load_tables

MASK_BITS = 62

Masks = tuple[int, ...]    # a set of numbered names


def _numbers(masks: Masks) -> list[int]:
    return [k * MASK_BITS + b for k, mask in enumerate(masks) for b in range(MASK_BITS) if mask >> b & 1]


def _held_by(part: pd.DataFrame, masks: Masks) -> np.ndarray:
    """Which patterns hold every name of a set."""
    held = np.ones(len(part), bool)
    for k, mask in enumerate(masks):
        held &= part[f"held{k}"].to_numpy() & mask == mask
    return held


def _extensions(sets: list[tuple[Masks, int]], n_names: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each set and each name after its last: who holds both, and what else all of these hold."""
    def extend(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for i, (masks, last) in enumerate(sets):
                holders = part[_held_by(part, masks)]
                held, n = holders.filter(like="held").to_numpy(), holders["n"].to_numpy()
                for number in range(last + 1, n_names):
                    k, bit = divmod(number, MASK_BITS)
                    if not masks[k] >> bit & 1 and (both := held[:, k] >> bit & 1 == 1).any():
                        found.append((i, number, n[both].sum(), *np.bitwise_and.reduce(held[both])))
            yield pd.DataFrame(found, columns=["i", "number", "n", *(f"set{k}" for k in range(len(sets[0][0])))])

    return extend


def complete_sets(patterns: DataFrame, n_names: int, least: int) -> dict[Masks, int]:
    """The complete sets of names that at least ``least`` employees hold together, with their number.

    ``patterns`` has masks ``held0``, ... of what is held and ``n`` employees.  There are as
    many rounds as the longest chain of sets.
    """
    columns = [f"set{k}" for k in range(-(-n_names // MASK_BITS))]
    adding = [F.sum("n").cast("long").alias("n"), *[F.bit_and(c).alias(c) for c in columns]]
    everyone = patterns.withColumnsRenamed({f"held{k}": c for k, c in enumerate(columns)}).agg(*adding).first()
    if not columns or (everyone["n"] or 0) < least:
        return {}
    found, sets = {tuple(everyone[1:]): everyone["n"]}, [(tuple(everyone[1:]), -1)]
    schema = ", ".join(["i int, number int, n long", *(f"{c} long" for c in columns)])
    while sets:
        grown = (patterns.mapInPandas(_extensions(sets, n_names), schema).groupBy("i", "number").agg(*adding)
                 .where(F.col("n") >= least).collect())
        # names that come with the new one must come after it; else another order finds the set
        new = [(tuple(r[3:]), r.number, r.n) for r in grown
               if not any(n < r.number for n in _numbers(tuple(a ^ b for a, b in zip(r[3:], sets[r.i][0]))))]
        found |= {masks: n for masks, _, n in new}
        sets = [(masks, number) for masks, number, _ in new]
    return found


def _stored_patterns(spark: SparkSession, location: str, min_share: float, target: str):
    """What active employees hold of the names that enough of them hold.

    Returns the held names, each employee's masks, the patterns of masks, the names in the
    order of their numbers, the least number of holders and that of active employees.
    """
    t = load_tables(spark, location)
    held = publish(spark, active_holdings(t, t.assignments_by_employee()).where("entitlement_name is not null")
                   .select("employee_id", "department", "entitlement_name").distinct(), os.path.join(target, "held"))
    active = t.employees.where(F.col("status") == ACTIVE).count()
    least = next(n for n in range(max(1, int(min_share * active) - 1), active + 3) if n / max(active, 1) >= min_share)
    often = held.groupBy("entitlement_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    names = [r[0] for r in often.orderBy(F.desc("n"), "entitlement_name").collect()]    # few, see the module's text
    numbered = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "entitlement_name string, number int")
    masks = [F.bit_or(F.expr(f"if(number div {MASK_BITS} = {k}, shiftleft(1L, number % {MASK_BITS}), 0L)")).alias(f"held{k}")
             for k in range(-(-len(names) // MASK_BITS))]
    people = (held.join(F.broadcast(numbered), "entitlement_name").groupBy("employee_id", "department")
              .agg(F.count(F.lit(1)).alias("n"), *masks))
    patterns = publish(spark, people.groupBy("department", *[f"held{k}" for k in range(len(masks))])
                       .agg(F.count(F.lit(1)).alias("n")), os.path.join(target, "patterns"))
    return held, people.drop("n"), patterns, names, least, active


def mine_access_bundles(spark: SparkSession, location: str, min_share: float = BUNDLE_SHARE,
                        target: str | None = None) -> DataFrame:
    """Every complete set of two or more entitlement names that at least ``min_share`` of the
    active employees hold together, with its holders and their departments.

    The names held per employee and their patterns are written under ``target``.
    """
    target = target or default_target(spark, location, "access_bundles")
    check_target(location, target)
    _, _, patterns, names, least, active = _stored_patterns(spark, location, min_share, target)
    sets = [(masks, n) for masks, n in complete_sets(patterns, len(names), least).items() if len(_numbers(masks)) > 1]

    def by_department(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i, (masks, _) in enumerate(sets):
                yield pd.DataFrame({"i": i, "department": part["department"][_held_by(part, masks)].dropna().unique()})

    departments = (patterns.mapInPandas(by_department, "i int, department string")
                   .groupBy("i").agg(F.count_distinct("department").alias("departments")))
    bundles = spark.createDataFrame([(i, sorted(names[x] for x in _numbers(masks)), n, n / active) for i, (masks, n) in enumerate(sets)],
                                    "i int, entitlements array<string>, holders long, share double")
    return (bundles.join(departments, "i", "left").withColumn("departments", F.coalesce("departments", F.lit(0).cast("long")))
            .drop("i"))


def _savings(patterns: DataFrame, sets: list[Masks], chosen: list[Masks]) -> dict[int, tuple[int, int]]:
    """For each of ``sets`` its members and the grants it would replace after the ``chosen`` roles."""
    def save(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            left = _left_over(part, chosen)
            n, found = part["n"].to_numpy(), []
            for i, masks in enumerate(sets):
                open_names = sum(np.bitwise_count(left[k] & mask).astype(np.int64) for k, mask in enumerate(masks))
                members = _held_by(part, masks) & (open_names > 1)
                found.append((i, n[members].sum(), (n * open_names)[members].sum()))
            yield pd.DataFrame(found, columns=["i", "members", "replaced"])

    sums = (patterns.mapInPandas(save, "i int, members long, replaced long")
            .groupBy("i").agg(F.sum("members").alias("members"), F.sum("replaced").alias("replaced")).collect())
    return {r.i: (r.members, r.replaced) for r in sums}


def _left_over(part: pd.DataFrame, chosen: list[Masks], joined: Callable[[int, np.ndarray], None] | None = None) -> list[np.ndarray]:
    """Masks of the names not replaced by the ``chosen`` roles; ``joined`` hears who is in each of them."""
    left = [part[c].to_numpy().copy() for c in part.columns if c.startswith("held")]
    for role, masks in enumerate(chosen):
        open_names = sum(np.bitwise_count(left[k] & mask).astype(np.int64) for k, mask in enumerate(masks))
        members = _held_by(part, masks) & (open_names > 1)
        for k, mask in enumerate(masks):
            left[k][members] &= ~mask
        if joined:
            joined(role, members)
    return left


def choose_roles(patterns: DataFrame, sets: dict[Masks, tuple[str, ...]]) -> list[tuple[Masks, int, int]]:
    """Choose from ``sets`` (masks to sorted names), one after another, the role that saves most.

    Members of a role hold all of its names, at least two of them not yet replaced.  It saves
    the grants it replaces less one membership each.  Savings only ever fall, and only for sets
    that share names with a role chosen since.  So a round looks again at such sets alone, and
    takes every set that still leads without having been touched.  Returns each role's masks,
    members and replaced grants.
    """
    chosen: list[tuple[Masks, int, int]] = []
    known: dict[Masks, tuple[int, int]] = {}
    stale = list(sets)
    while stale:
        sums = _savings(patterns, stale, [masks for masks, _, _ in chosen])
        known |= {masks: sums.get(i, (0, 0)) for i, masks in enumerate(stale)}
        order = sorted((members - replaced, sets[masks], masks) for masks, (members, replaced) in known.items() if replaced > members)
        taken: list[Masks] = []
        for _, _, masks in order:
            if any(a & b for other in taken for a, b in zip(masks, other)):
                break
            taken.append(masks)
        chosen += [(masks, *known.pop(masks)) for masks in taken]
        known = {masks: n for masks, n in known.items() if n[1] > n[0]}
        stale = [masks for masks in known if any(a & b for other in taken for a, b in zip(masks, other))]
    return chosen


def cover_access_with_roles(spark: SparkSession, location: str, min_share: float = BUNDLE_SHARE,
                            target: str | None = None) -> DataFrame:
    """Replace single grants by roles chosen from the bundles, without changing anyone's access.

    Writes ``memberships`` (one row per role and member) and ``direct_grants`` (what active
    employees hold besides) under ``target``.  Returns the roles in the order of their choice
    with their members, the grants they replace and what that saves.
    """
    target = target or default_target(spark, location, "covering_roles")
    check_target(location, target)
    held, people, patterns, names, least, _ = _stored_patterns(spark, location, min_share, target)
    sets = {masks: tuple(sorted(names[x] for x in _numbers(masks))) for masks in complete_sets(patterns, len(names), least)}
    roles = choose_roles(patterns, {masks: found for masks, found in sets.items() if len(found) > 1})
    chosen = [masks for masks, _, _ in roles]

    def join_roles(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            _left_over(part, chosen, lambda role, members: found.append(
                pd.DataFrame({"position": role + 1, "employee_id": part["employee_id"][members]})))
            yield from found

    rows = [(i, list(sets[masks]), members, replaced, replaced - members) for i, (masks, members, replaced) in enumerate(roles, 1)]
    result = spark.createDataFrame(rows, "position int, entitlements array<string>, members long, replaced_grants long, saved long")
    memberships = publish(spark, people.mapInPandas(join_roles, "position int, employee_id long"), os.path.join(target, "memberships"))
    by_role = (memberships.join(F.broadcast(result), "position")
               .select("employee_id", F.explode("entitlements").alias("entitlement_name")))
    direct = held.select("employee_id", "entitlement_name").join(by_role, ["employee_id", "entitlement_name"], "left_anti")
    publish(spark, direct, os.path.join(target, "direct_grants"))
    return result
