"""Load the raw access tables with fixed schemas and typed dates.

Tables are read from ``<location>/<table>.<ext>`` (a file or a folder of part files)
in Parquet, CSV with a header, or JSON lines.  The schema is always applied, never
inferred.  CSV fields are read as text and ids converted with ``try_cast`` so a
malformed integer becomes NULL instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from grantlens.functions.dates import parse_date_columns
from grantlens.sources.paths import is_local, plain_path
from grantlens.model import (
    APPLICATIONS,
    ASSIGNMENTS,
    DATE_COLUMNS,
    DELIVERIES,
    EMPLOYEES,
    ENTITLEMENTS,
    RAW_SCHEMAS,
    TABLE_NAMES,
    AccessTables,
)

FORMATS = ("parquet", "csv", "json")
_EXTENSIONS = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Spark's own file listing, so it works for
    every filesystem the cluster can read (local, HDFS, object stores)."""
    if is_local(path):
        return os.path.exists(plain_path(path))   # without a Spark job
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def table_path(location: str, table: str, fmt: str = "parquet", spark: SparkSession | None = None) -> str:
    """Path of one table under ``location``: ``<table>.<ext>`` (a file or a folder of
    part files), else a folder named ``<table>``."""
    with_ext = os.path.join(location, table + _EXTENSIONS[fmt])
    bare = os.path.join(location, table)
    if spark is None:
        exists = os.path.exists
    else:
        def exists(p):
            return path_exists(spark, p)
    if exists(with_ext) or not exists(bare):
        return with_ext
    return bare


def csv_options() -> dict:
    """Options that keep text byte for byte through a CSV round trip."""
    return {"header": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"',
            "mode": "PERMISSIVE"}


def read_raw(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw table with its fixed schema; dates are still text."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    schema = RAW_SCHEMAS[table]
    path = table_path(location, table, fmt, spark)
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        df = spark.read.schema(text_schema).options(**csv_options()).option("multiLine", table != ASSIGNMENTS).csv(path)
        return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                           if not isinstance(f.dataType, T.StringType) else F.col(f.name)
                           for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(path)


def type_table(df: DataFrame, table: str) -> DataFrame:
    """Apply the date rule to the table's date columns."""
    return parse_date_columns(df, DATE_COLUMNS[table])


def _load(spark, location, table, fmt):
    return type_table(read_raw(spark, location, table, fmt), table)


def load_employees(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Employees with typed hire and leave dates; rows and text unchanged."""
    return _load(spark, location, EMPLOYEES, fmt)


def load_applications(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The application catalog with a typed onboarding date."""
    return _load(spark, location, APPLICATIONS, fmt)


def load_entitlements(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Entitlements with 64-bit ids; orphan ``app_id`` values are kept."""
    return _load(spark, location, ENTITLEMENTS, fmt)


def load_access_assignments(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Assignments with typed grant and last-use dates; repeats and orphans kept."""
    return _load(spark, location, ASSIGNMENTS, fmt)


def load_assignment_deliveries(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Assignment rows as they were reported, with the day of their delivery."""
    return _load(spark, location, DELIVERIES, fmt)


def tables_from_raw(raw: dict) -> AccessTables:
    """Typed bundle from a mapping of table name to raw DataFrame."""
    return AccessTables(*[type_table(raw[name], name) for name in TABLE_NAMES], raw=dict(raw))


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> AccessTables:
    """The four typed tables of one snapshot."""
    return tables_from_raw({name: read_raw(spark, location, name, fmt) for name in TABLE_NAMES})


def load_catalog_tables(spark: SparkSession, database: str | None = None) -> AccessTables:
    """The four typed tables from tables registered in the session catalog (for
    example a metastore database), columns cast to the fixed raw schema."""
    raw = {}
    for name in TABLE_NAMES:
        qualified = f"{database}.{name}" if database else name
        df = spark.table(qualified)
        raw[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields])
    return tables_from_raw(raw)
