"""Audit policy defaults and the shared working folder.

Every audit takes its policy as explicit parameters; these are the defaults.  The
reference day is a fixed parameter, never the wall clock, so results are repeatable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

AS_OF = _dt.date(2026, 9, 1)
DORMANT_DAYS = 180
EXEMPT_DEPARTMENTS = ("IT Ops",)
ROLE_THRESHOLD = 0.70
BUNDLE_SHARE = 0.05
DORMANT_SWEEP_DAYS = (30, 60, 90, 180, 365)
ROLE_SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)
SEED = 42


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for published datasets and streaming checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one, else the session's
    warehouse folder (``spark.sql.warehouse.dir``), where Spark itself keeps managed
    tables and which every executor can reach.  It is read from the session, never
    invented.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def free_finished_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of each job when it ends, not when memory runs short.

    For jobs of many steps that each store their result: none reads the files of another.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
