"""Incremental upsert of assignment deliveries into the consolidated table.

The table is cut into buckets by a hash of the employee id.  A commit log,
``<table>/_commits/<n>.json``, names the folder that holds each bucket.  Applying a delivery
merges it (see :func:`grantlens.operators.breakdowns.merge_consolidated`) with the buckets
of its employees, writes these to new folders, and only then publishes commit n+1 by an atomic
link.  Readers open the folders of the newest commit, so they see the table before or after
a delivery, never a half-written one.  Each commit lists all deliveries applied so far, so one
that is submitted again is recognised and skipped.  Files are known by their rows: a copy under
another name or date is the same delivery.

The commit log links files in a POSIX folder (a local disk or a shared mount) and refuses
other locations; object stores need a transactional table format instead.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from grantlens.model import ASSIGNMENTS, DATE_COLUMNS, RAW_SCHEMAS
from grantlens.functions.dates import parse_date_columns
from grantlens.operators.breakdowns import consolidate, merge_consolidated
from grantlens.sources.paths import is_local

BUCKETS = 64    # of one table; a bucket can have any number of files

CONSOLIDATED_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType(), True),
    T.StructField("entitlement_id", T.LongType(), True),
    T.StructField("granted_date", T.DateType(), True),
    T.StructField("last_used_date", T.DateType(), True),
    T.StructField("source_rows", T.LongType(), True),
])


def _commits(table: str) -> str:
    return os.path.join(table, "_commits")


def current_commit(table: str) -> dict | None:
    """The newest published commit of ``table``, or None for a new table."""
    if not is_local(table):
        raise ValueError(f"{table} is neither on a local disk nor on a mounted share")
    folder = _commits(table)
    if not os.path.isdir(folder):
        return None
    versions = sorted(int(f[:-5]) for f in os.listdir(folder) if f.endswith(".json") and f[:-5].isdigit())
    if not versions:
        return None
    with open(os.path.join(folder, f"{versions[-1]}.json")) as fh:
        return json.load(fh)


def _read_buckets(spark: SparkSession, table: str, folders: Iterable[str]) -> DataFrame:
    paths = [os.path.join(table, folder) for folder in folders]
    return spark.read.schema(CONSOLIDATED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CONSOLIDATED_SCHEMA)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The consolidated table as of its newest commit (empty before the first)."""
    commit = current_commit(table)
    if commit is None:
        return spark.createDataFrame([], CONSOLIDATED_SCHEMA)
    return _read_buckets(spark, table, commit["buckets"].values())


def _publish_commit(table: str, commit: dict) -> None:
    folder = _commits(table)
    os.makedirs(folder, exist_ok=True)
    final = os.path.join(folder, f"{commit['version']}.json")
    staging = os.path.join(folder, f".{commit['version']}.{uuid.uuid4().hex}.tmp")
    with open(staging, "w") as fh:
        json.dump(commit, fh)
    try:
        os.link(staging, final)   # fails when another writer has committed this version
    except FileExistsError:
        raise RuntimeError(f"version {commit['version']} of {table} was committed by another writer") from None
    finally:
        os.remove(staging)


def apply_delivery(spark: SparkSession, table: str, delivery: DataFrame, *delivery_ids: str) -> int:
    """Upsert the raw assignment rows of ``delivery`` into ``table`` once.

    Returns the version that holds the delivery.  ``delivery_ids`` name what it consists of
    (for example its files).  If all of them were applied before, nothing happens; if only some
    were, the delivery is refused, since its rows cannot be told apart.
    """
    commit = current_commit(table) or {"version": 0, "deliveries": [], "buckets": {}}
    known = set(delivery_ids) & set(commit["deliveries"])
    if known and known == set(delivery_ids):
        return commit["version"]
    if known:
        raise ValueError(f"already applied, submit the others alone: {sorted(known)}")
    version, bucket = commit["version"] + 1, F.pmod(F.xxhash64("employee_id"), F.lit(BUCKETS)).cast("int")
    typed = parse_date_columns(delivery.select("employee_id", "entitlement_id", "granted_date", "last_used_date"),
                               DATE_COLUMNS[ASSIGNMENTS])
    touched = [str(r[0]) for r in typed.select(bucket).distinct().collect()]
    current = _read_buckets(spark, table, [commit["buckets"][b] for b in touched if b in commit["buckets"]])
    folder = f"v={version}-{uuid.uuid4().hex}"   # writers of one version never share a folder
    (merge_consolidated(current, consolidate(typed)).withColumn("bucket", bucket)
     .repartitionByRange("bucket", "employee_id").write.partitionBy("bucket").parquet(os.path.join(table, folder)))
    _publish_commit(table, {"version": version, "deliveries": commit["deliveries"] + list(delivery_ids),
                            "buckets": commit["buckets"] | {b: f"{folder}/bucket={b}" for b in touched}})
    return version


def upsert_deliveries(spark: SparkSession, table: str, deliveries) -> DataFrame:
    """Apply ``(delivery_id, DataFrame)`` pairs in order; return the table."""
    for delivery_id, df in deliveries:
        apply_delivery(spark, table, df, delivery_id)
    return read_table(spark, table)


def upsert_new_files(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Apply the Parquet files under ``source`` whose rows ``table`` does not hold yet; return the table.

    A file is known by the number of its rows and two sums of their hashes.  So a file that is
    copied, renamed or dated anew is not applied again, while one with other rows is.
    """
    rows = spark.read.schema(RAW_SCHEMAS[ASSIGNMENTS]).parquet(source).select("*", F.col("_metadata.file_path").alias("_file"))
    columns = RAW_SCHEMAS[ASSIGNMENTS].names
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("string")
    files = rows.groupBy("_file").agg(F.concat_ws("|", F.count(F.lit(1)), total(1), total(2)).alias("rows")).collect()
    commit = current_commit(table)
    applied = set(commit["deliveries"]) if commit else set()
    new = {r["rows"]: r["_file"] for r in files if r["rows"] not in applied}
    if new:
        apply_delivery(spark, table, rows.where(F.col("_file").isin(*new.values())), *new)
    return read_table(spark, table)
