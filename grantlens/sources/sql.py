"""Caller-supplied audit SQL over the four tables registered by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.model import TABLE_NAMES, AccessTables


def register_views(tables: AccessTables, prefix: str = "") -> None:
    """Register the typed tables as temporary views named after the tables."""
    for name in TABLE_NAMES:
        tables.table(name).createOrReplaceTempView(prefix + name)


def run_sql(spark: SparkSession, tables: AccessTables, text: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL ``text`` with named parameters ``args`` over the four tables."""
    register_views(tables)
    return spark.sql(text, args=args or None)
