"""Continuous ingest of arriving assignment files with the batch ingest rules.

Rows with a NULL employee_id, entitlement_id or granted_date (after typing) are
quarantined as they arrive.  Each micro-batch writes its other rows as a change set of its
own, named by the batch, so a replayed batch rewrites the same files.  The stream keeps no
state, however many rows arrive.

A pair with one distinct row is a clean row; a pair with two or more is quarantined, every
version of it, even if an earlier batch had published it as clean.  Repeats collapse, also
those from different files.  :func:`read_ingested_stream` resolves the table from the
change sets at any time, also while the stream runs, and :func:`compact` writes the
resolved table and quarantine as plain datasets.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.model import ASSIGNMENTS, TYPED_SCHEMAS
from grantlens.plans.ingest import conflicting_rows, incomplete_rows, required_columns
from grantlens.plans.publish import publish
from grantlens.sources.tables import path_exists
from grantlens.sources.writers import write_dataset
from grantlens.streaming.jobs import typed

KEY = ["employee_id", "entitlement_id"]
COLUMNS = [f.name for f in TYPED_SCHEMAS[ASSIGNMENTS].fields]


def start_ingest(stream: DataFrame, target: str, checkpoint: str,
                 available_now: bool = False) -> list[StreamingQuery]:
    """Start the two queries of the ingest: the NULL quarantine and the pair changes."""
    nulls = incomplete_rows(stream, ASSIGNMENTS)
    complete = typed(stream).dropna(subset=required_columns(ASSIGNMENTS))

    q_nulls = (nulls.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", os.path.join(checkpoint, "nulls"))
               .option("path", os.path.join(target, "_quarantine_nulls")))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        # Replaying a batch after a stop rewrites the same change set: idempotent.
        write_dataset(batch, os.path.join(target, "_changes", f"batch_id={batch_id}"))

    q_rows = (complete.writeStream.outputMode("append")
              .option("checkpointLocation", os.path.join(checkpoint, "rows"))
              .foreachBatch(write_changes))
    if available_now:
        q_nulls = q_nulls.trigger(availableNow=True)
        q_rows = q_rows.trigger(availableNow=True)
    return [q_nulls.start(), q_rows.start()]


def _arrived(spark: SparkSession, target: str) -> DataFrame:
    """Every complete row so far, repeats included."""
    changes_dir = os.path.join(target, "_changes")
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], TYPED_SCHEMAS[ASSIGNMENTS])
    return (spark.read.schema(TYPED_SCHEMAS[ASSIGNMENTS]).option("basePath", changes_dir)
            .parquet(changes_dir).select(*COLUMNS))


def _pairs(arrived: DataFrame) -> DataFrame:
    """One row per pair: its dates, and whether all of its rows ``agree`` on them."""
    granted, used = F.col("granted_date"), F.col("last_used_date")
    same_use = (F.count(used) == 0) | ((F.count(used) == F.count(F.lit(1))) & (F.min(used) == F.max(used)))
    return arrived.groupBy(*KEY).agg(F.min(granted).alias("granted_date"), F.min(used).alias("last_used_date"),
                                     ((F.min(granted) == F.max(granted)) & same_use).alias("agree"))


def read_ingested_stream(spark: SparkSession, target: str) -> DataFrame:
    """The clean assignment table as of the last committed micro-batch."""
    return _pairs(_arrived(spark, target)).where("agree").select(*COLUMNS)


def read_quarantine_stream(spark: SparkSession, target: str, conflicting: DataFrame | None = None) -> DataFrame:
    """Quarantined rows: NULL required columns and every version of conflicting pairs, which
    may be given if they are known."""
    arrived = _arrived(spark, target)
    pairs = _pairs(arrived).where("not agree").select(*KEY) if conflicting is None else conflicting
    conflicts = conflicting_rows(arrived.join(pairs, KEY, "left_semi").distinct(), ASSIGNMENTS)
    nulls_dir = os.path.join(target, "_quarantine_nulls")
    if path_exists(spark, nulls_dir):
        return spark.read.parquet(nulls_dir).unionByName(conflicts)
    return conflicts


def compact(spark: SparkSession, target: str, out: str) -> DataFrame:
    """Write the resolved clean table and quarantine under ``out``; return the table.

    The rows are brought together once.  The pairs in conflict are written on their own: they
    are few as a rule, and then their rows are found without a shuffle.
    """
    pairs = _pairs(_arrived(spark, target)).persist(StorageLevel.DISK_ONLY)
    try:
        table = publish(spark, pairs.where("agree").select(*COLUMNS), os.path.join(out, ASSIGNMENTS))
        conflicting = publish(spark, pairs.where("not agree").select(*KEY), os.path.join(out, "_conflicting_pairs"))
    finally:
        pairs.unpersist()
    write_dataset(read_quarantine_stream(spark, target, conflicting), os.path.join(out, "_quarantine"))
    return table
