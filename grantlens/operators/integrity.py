"""Integrity checks on the raw tables.

The source declares NOT NULL, primary and foreign keys but enforces none of them, and
dates arrive as text.  These jobs report every violation as rows.  Each check is one
scan and one aggregation per table; child keys are pre-aggregated before the anti-join
against their parent so the join sees each distinct value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from grantlens.config import AS_OF
from grantlens.functions.dates import DateLike, day_literal, parse_date
from grantlens.model import (
    APPLICATION_STATUSES,
    APPLICATIONS,
    ASSIGNMENTS,
    DATE_COLUMNS,
    EMPLOYEE_STATUSES,
    EMPLOYEES,
    ENTITLEMENTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    TABLE_NAMES,
    AccessTables,
)


def _raw(t: AccessTables, name: str) -> DataFrame:
    if t.raw is None or name not in t.raw:
        raise ValueError("integrity checks read the raw tables; load them with load_tables")
    return t.raw[name]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_violations(t: AccessTables) -> DataFrame:
    """NULL count for each of the seventeen required columns; a date column also counts
    texts that denote no date.  Always one row per required column."""
    parts = []
    for name in TABLE_NAMES:
        raw = _raw(t, name)
        dates = set(DATE_COLUMNS[name])
        aggs = [F.count_if((parse_date(c) if c in dates else F.col(c)).isNull()).cast("bigint").alias(c)
                for c in REQUIRED_COLUMNS[name]]
        counted = raw.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in REQUIRED_COLUMNS[name]])).alias("v")
        parts.append(counted.select(F.lit(name).alias("table_name"), stack)
                     .select("table_name", "v.column_name", "v.null_rows"))
    return _union(parts)


def duplicate_keys(t: AccessTables) -> DataFrame:
    """Primary-key values found in two or more rows; a pair key reads ``emp|ent``."""
    parts = []
    for name in TABLE_NAMES:
        keys = PRIMARY_KEYS[name]
        raw = _raw(t, name).select(*keys)
        not_null = None
        for k in keys:
            cond = F.col(k).isNotNull()
            not_null = cond if not_null is None else not_null & cond
        counted = (raw.where(not_null).groupBy(*keys)
                   .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .where(F.col("row_count") > 1))
        key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        parts.append(counted.select(F.lit(name).alias("table_name"), key_text.alias("key_value"),
                                    "row_count"))
    return _union(parts)


def orphan_rows(t: AccessTables) -> DataFrame:
    """Non-NULL foreign-key values that match no parent key, with their row counts."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        counted = (_raw(t, child).where(F.col(col).isNotNull()).groupBy(col)
                   .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
        parents = _raw(t, parent).select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        parts.append(counted.join(parents, col, "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("bigint").alias("key_value"), "row_count"))
    return _union(parts)


def date_parse_failures(t: AccessTables) -> DataFrame:
    """Distinct non-NULL date texts that denote no date, per table and column."""
    parts = []
    for name in (EMPLOYEES, APPLICATIONS, ASSIGNMENTS):
        for col in DATE_COLUMNS[name]:
            bad = _raw(t, name).where(F.col(col).isNotNull() & parse_date(col).isNull())
            parts.append(bad.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.col(col).alias("bad_value"), "row_count"))
    return _union(parts)


def status_domain_violations(t: AccessTables) -> DataFrame:
    """Status texts outside the allowed sets (exact comparison; NULL not reported)."""
    parts = []
    for name, allowed in ((EMPLOYEES, EMPLOYEE_STATUSES), (APPLICATIONS, APPLICATION_STATUSES)):
        bad = _raw(t, name).where(F.col("status").isNotNull() & ~F.col("status").isin(*allowed))
        parts.append(bad.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.col("status").alias("status_value"),
                             "row_count"))
    return _union(parts)


def entitlement_name_collisions(t: AccessTables) -> DataFrame:
    """Entitlement names carried by two or more rows (exact text), which role mining
    merges; with the sorted ids and distinct application ids carrying them.  Groups
    are bounded by the size of the entitlement catalog."""
    ents = _raw(t, ENTITLEMENTS).where(F.col("entitlement_name").isNotNull())
    return (ents.groupBy("entitlement_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("id_count"),
                 F.array_sort(F.collect_list("entitlement_id")).alias("entitlement_ids"),
                 F.array_sort(F.collect_set("app_id")).alias("app_ids"))
            .where(F.col("id_count") > 1))


def assignment_date_anomalies(t: AccessTables, as_of: DateLike = AS_OF) -> DataFrame:
    """Assignment rows granted or used after ``as_of``, or used before the grant."""
    aa = t.access_assignments
    g, u = F.col("granted_date"), F.col("last_used_date")
    day = day_literal(as_of)
    flagged = aa.select(
        "employee_id", "entitlement_id", "granted_date", "last_used_date",
        F.coalesce(g > day, F.lit(False)).alias("future_grant"),
        F.coalesce(u > day, F.lit(False)).alias("future_use"),
        F.coalesce(u < g, F.lit(False)).alias("use_before_grant"))
    return flagged.where(F.col("future_grant") | F.col("future_use") | F.col("use_before_grant"))

