"""Write the typed tables and job outputs, and read them back.

Writes replace the target (``mode("overwrite")``); nothing is appended.  A target that
equals the location being read is refused, because Spark would delete the input
before reading it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grantlens.model import TABLE_NAMES, TYPED_SCHEMAS, AccessTables
from grantlens.sources.paths import plain_path
from grantlens.sources.tables import csv_options


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**csv_options())
    writer.save(path)


def read_written(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read back a dataset written by :func:`write_dataset` with a fixed schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**csv_options())
    return reader.load(path)


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark jobs (zero-argument callables) from a few threads and
    return their results in order.

    Spark schedules jobs from several threads side by side, so small jobs that each
    use a few tasks share the executors instead of queueing.  The first failure is
    raised after every started job has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def write_tables(spark: SparkSession, tables: AccessTables, target: str, fmt: str = "parquet",
                 source: str | None = None) -> DataFrame:
    """Replace the four tables under ``target`` and return ``(table_name, row_count)``
    counted by reading the written data back.  The four writes run as concurrent jobs."""
    if source is not None and plain_path(source) == plain_path(target):
        raise ValueError("refusing to write tables over the location they are read from")

    def write_one(name):
        def run():
            path = os.path.join(target, name)
            write_dataset(tables.table(name), path, fmt)
            return name, read_written(spark, path, TYPED_SCHEMAS[name], fmt).count()
        return run

    rows = run_concurrently([write_one(name) for name in TABLE_NAMES])
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
