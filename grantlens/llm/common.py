"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from grantlens.config import free_finished_shuffles


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of them where there are fewer.

    The rows are chosen by a hash of ``key``, so a rerun picks the same ones.  Labels must
    be few, as those of classes are: their counts are broadcast.
    """
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(label, "_label")
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
            .where(draw < F.lit(float(per_label)) / F.col("_n"))
            .drop("_label", "_n"))


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, read back: it cuts the lineage.

    A lost executor then costs a re-read, and values that depend on how rows were dealt
    out stay as they were written.  Nothing reads the shuffle files of the write again, so they
    are deleted when it ends.  A local session without a checkpoint folder gets one; on a
    cluster the folder must be shared, so there it has to be set.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        folder = context.getCheckpointDir()
    path = os.path.join(folder, f"table-{uuid.uuid4().hex}")
    free_finished_shuffles(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
