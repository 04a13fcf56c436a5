"""Exact numbers of holders for any grouping, from one summary of the assignments.

Distinct counts of fine groups cannot be added up, since a person may be in several.  The
summary therefore counts people by their profile: the set of all groups that they are in.
Whatever is grouped later, a person is in a group exactly when their profile touches it, so
the counts of those profiles add up to the exact number.  Many people share a profile, which
keeps the summary far smaller than the assignments.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from grantlens.model import AccessTables

ATTRIBUTES = ("department", "employee_status", "owner_department", "app_status")


def access_profiles(t: AccessTables) -> DataFrame:
    """How many holders, and how many grants, have each profile.

    A profile is a set of ``people`` (department and status) and a set of ``applications``
    (owner and status).  For a ``measure`` of ``holders`` the latter are all that a person has
    access to, for ``grants`` that of one entitlement.  Grants are distinct pairs of employee
    and entitlement; those without employee, entitlement or application drop out.
    """
    people = t.employees.groupBy("employee_id").agg(F.sort_array(F.collect_set(
        F.struct("department", F.col("status").alias("employee_status")))).alias("people"))
    application = F.struct("owner_department", "app_status")
    # An employee has at most one grant per entitlement of the catalog.
    held = (t.access_assignments.select("employee_id", "entitlement_id").distinct()
            .join(t.catalog(), "entitlement_id")
            .groupBy("employee_id").agg(F.collect_set(F.struct("entitlement_id", application.alias("application"))).alias("held")))
    all_applications = F.sort_array(F.array_distinct(F.col("held.application")))

    def of_entitlement(entitlement: Column) -> Column:
        same = F.filter("held", lambda h: h["entitlement_id"] == entitlement)
        return F.sort_array(F.array_distinct(F.transform(same, lambda h: h["application"])))

    entry = lambda measure, applications: F.struct(F.lit(measure).alias("measure"), applications.alias("applications"))
    entries = F.concat(F.array(entry("holders", all_applications)),
                       F.transform(F.array_distinct(F.col("held.entitlement_id")), lambda e: entry("grants", of_entitlement(e))))
    return (held.join(people, "employee_id").select("people", F.inline(entries))
            .groupBy("measure", "people", "applications").agg(F.count(F.lit(1)).alias("number"))
            .withColumn("profile", F.monotonically_increasing_id()))


def _cells(profiles: DataFrame) -> DataFrame:
    return (profiles.select("profile", "measure", "number", F.inline("people"), "applications")
            .select("*", F.inline("applications")).drop("applications"))


def _counts() -> list[Column]:
    return [F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("number"))), F.lit(0)).alias(m) for m in ("holders", "grants")]


def count_holders(profiles: DataFrame, **groups: Column) -> DataFrame:
    """Exact ``holders`` and ``grants`` per combination of the given groups.

    Each group is an expression over the four attributes, such as one that merges several
    departments.  ``profiles`` is the stored summary; nothing else is read.
    """
    found = _cells(profiles).select("profile", "measure", "number", *(c.alias(n) for n, c in groups.items()))
    return found.distinct().groupBy(*groups).agg(*_counts())


def holder_count_cube(profiles: DataFrame) -> DataFrame:
    """Exact ``holders`` and ``grants`` for every combination of the four attributes.

    ``grouped_by`` names the attributes of a row; the others are NULL in it.  The grand total
    is there even without any access.
    """
    subsets = [s for n in range(len(ATTRIBUTES) + 1) for s in combinations(ATTRIBUTES, n)]
    per_profile = (_cells(profiles)
                   .groupingSets([["profile", "measure", "number", *s] for s in subsets], "profile", "measure", "number", *ATTRIBUTES)
                   .agg(F.grouping_id().cast("int").alias("left_out")))
    nothing = profiles.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("profile"), F.lit("holders").alias("measure"), F.lit(0).cast("bigint").alias("number"),
        *(F.lit(None).cast("string").alias(a) for a in ATTRIBUTES), F.lit(2 ** len(ATTRIBUTES) - 1).alias("left_out"))
    present = [F.when(F.col("left_out").bitwiseAND(1 << (len(ATTRIBUTES) - 1 - i)) == 0, F.lit(a)) for i, a in enumerate(ATTRIBUTES)]
    return (per_profile.unionByName(nothing).groupBy("left_out", *ATTRIBUTES).agg(*_counts())
            .select(F.array_compact(F.array(*present)).alias("grouped_by"), *ATTRIBUTES, "holders", "grants"))
