"""Where published datasets go, and how they are replaced.

A published dataset is written with ``mode("overwrite")`` and read back with the
schema it was written with, so the returned DataFrame is what readers of the dataset
see.  Default targets live under the shared checkpoint folder, one folder per input
location, so re-running a job on the same input replaces its earlier output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from grantlens.config import shared_dir
from grantlens.sources.paths import overlap, plain_path
from grantlens.sources.writers import read_written, write_dataset


def default_target(spark: SparkSession, location: str, job: str) -> str:
    """Stable output folder of ``job`` for the tables under ``location``."""
    digest = hashlib.sha1(plain_path(location).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "grantlens", "published", digest, job)


def check_target(source: str, target: str) -> None:
    """Refuse a target that is, contains or lies inside the location being read."""
    if overlap(source, target):
        raise ValueError(f"refusing to write {target!r}: it overlaps the input location {source!r}")


def publish(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace ``path`` with ``df`` and return the dataset as written."""
    schema = df.schema
    write_dataset(df, path, fmt)
    return read_written(spark, path, schema, fmt)

