"""Schemas, keys and the bundle of the four access-review tables.

Raw tables arrive as the source systems export them: ids are 64-bit integers and
every ``*_date`` column is text.  Loading applies these schemas (never inferred)
and turns the date texts into ``DATE`` values by the date rule in
:mod:`grantlens.functions.dates`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import Column, DataFrame, functions as F, types as T

from grantlens.functions.dates import parse_date_columns

EMPLOYEES = "employees"
APPLICATIONS = "applications"
ENTITLEMENTS = "entitlements"
ASSIGNMENTS = "access_assignments"
TABLE_NAMES = (EMPLOYEES, APPLICATIONS, ENTITLEMENTS, ASSIGNMENTS)
DELIVERIES = "assignment_deliveries"   # what was reported when; only the history reads it

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()


def _struct(cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Column layout of each table as exported: dates are still text.
RAW_SCHEMAS = {
    EMPLOYEES: _struct([("employee_id", _L), ("name", _S), ("department", _S), ("job_title", _S),
                        ("status", _S), ("hire_date", _S), ("leave_date", _S)]),
    APPLICATIONS: _struct([("app_id", _L), ("app_name", _S), ("owner_department", _S),
                           ("onboarded_date", _S), ("status", _S)]),
    ENTITLEMENTS: _struct([("entitlement_id", _L), ("app_id", _L), ("entitlement_name", _S)]),
    ASSIGNMENTS: _struct([("employee_id", _L), ("entitlement_id", _L), ("granted_date", _S),
                          ("last_used_date", _S)]),
    DELIVERIES: _struct([("delivery_id", _L), ("delivered_on", _D), ("employee_id", _L),
                         ("entitlement_id", _L), ("granted_date", _S), ("last_used_date", _S)]),
}

# Date-text columns of each table.
DATE_COLUMNS = {
    EMPLOYEES: ("hire_date", "leave_date"),
    APPLICATIONS: ("onboarded_date",),
    ENTITLEMENTS: (),
    ASSIGNMENTS: ("granted_date", "last_used_date"),
    DELIVERIES: ("granted_date", "last_used_date"),
}

# Same layout after loading: date texts become DATE.
TYPED_SCHEMAS = {
    name: T.StructType([
        T.StructField(f.name, _D if f.name in DATE_COLUMNS[name] else f.dataType, True)
        for f in schema.fields
    ])
    for name, schema in RAW_SCHEMAS.items()
}

# Declared primary keys (the assignment key is the pair).
PRIMARY_KEYS = {
    EMPLOYEES: ("employee_id",),
    APPLICATIONS: ("app_id",),
    ENTITLEMENTS: ("entitlement_id",),
    ASSIGNMENTS: ("employee_id", "entitlement_id"),
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    (ENTITLEMENTS, "app_id", APPLICATIONS, "app_id"),
    (ASSIGNMENTS, "employee_id", EMPLOYEES, "employee_id"),
    (ASSIGNMENTS, "entitlement_id", ENTITLEMENTS, "entitlement_id"),
)

# Columns the schema declares NOT NULL (seventeen in all).
REQUIRED_COLUMNS = {
    EMPLOYEES: ("employee_id", "name", "department", "job_title", "status", "hire_date"),
    APPLICATIONS: ("app_id", "app_name", "owner_department", "onboarded_date", "status"),
    ENTITLEMENTS: ("entitlement_id", "app_id", "entitlement_name"),
    ASSIGNMENTS: ("employee_id", "entitlement_id", "granted_date"),
}

# Allowed status values; comparisons are exact.
EMPLOYEE_STATUSES = ("active", "leaver", "mover")
APPLICATION_STATUSES = ("active", "retired")
ACTIVE, LEAVER, MOVER = EMPLOYEE_STATUSES

# The catalog (applications and entitlements) is a small, fixed-size dimension.  It is
# broadcast to the assignment fact table only after a row count proves it this small.
CATALOG_BROADCAST_MAX_ROWS = 200_000

# Assignments that one task compares: a few hundred MB with what belongs to them.
ASSIGNMENTS_PER_TASK = 1_000_000


@dataclass
class AccessTables:
    """The four typed tables of one access review snapshot.

    Operators take this bundle and return lazy DataFrames.  The only work done eagerly
    is the size check that decides whether the catalog may be broadcast; its answer is
    remembered for the life of the bundle.
    """

    employees: DataFrame
    applications: DataFrame
    entitlements: DataFrame
    access_assignments: DataFrame
    catalog_broadcast_max_rows: int = CATALOG_BROADCAST_MAX_ROWS
    raw: Optional[dict] = field(default=None, repr=False)
    _small: dict = field(default_factory=dict, repr=False)
    _tasks: Optional[int] = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _bounded(self, key: str, df: DataFrame) -> DataFrame:
        """``broadcast(df)`` when ``df`` has at most the allowed rows, else ``df`` unchanged."""
        if key not in self._small:
            limit = self.catalog_broadcast_max_rows
            self._small[key] = df.limit(limit + 1).count() <= limit
        return F.broadcast(df) if self._small[key] else df

    def entitlement_dim(self) -> DataFrame:
        """``(entitlement_id, app_id, entitlement_name)``, broadcast when proven small."""
        return self._bounded(ENTITLEMENTS, self.entitlements.select(
            "entitlement_id", "app_id", "entitlement_name"))

    def application_dim(self) -> DataFrame:
        """Applications, broadcast when proven small."""
        return self._bounded(APPLICATIONS, self.applications)

    def catalog(self) -> DataFrame:
        """Entitlements inner-joined to their application: one row per entitlement whose
        ``app_id`` names an application.  Columns: entitlement_id, entitlement_name,
        app_id, app_name, owner_department, app_status, app_onboarded_date."""
        ents = self.entitlements.select("entitlement_id", "app_id", "entitlement_name")
        apps = self.applications.select(
            "app_id", "app_name", "owner_department",
            F.col("status").alias("app_status"), F.col("onboarded_date").alias("app_onboarded_date"))
        return self._bounded("catalog", ents.join(apps, "app_id", "inner"))

    def catalog_is_small(self) -> bool:
        """Whether :meth:`catalog` is broadcast, so that joining it again costs next to nothing."""
        if "catalog" not in self._small:
            self.catalog()
        return self._small["catalog"]

    def assignments_by_employee(self) -> DataFrame:
        """The assignments, those of an employee together, in as many parts as their number asks for.

        Left to itself, Spark goes by the size of files, which hold tens of millions of
        assignments per 100 MB.
        """
        if self._tasks is None:
            self._tasks = -(-self.access_assignments.count() // ASSIGNMENTS_PER_TASK)
        if self._tasks < 2:
            return self.access_assignments
        usual = int(self.access_assignments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self.access_assignments.repartition(max(self._tasks, usual), "employee_id")

    def assignments_by_text(self, text_predicate: Column, typed_predicate: Column | None) -> DataFrame:
        """Typed assignments kept by a predicate on the raw date texts.

        Filtering the raw text lets Parquet skip row groups before any date is parsed.
        Without the raw table the typed predicate is used; ``None`` means the question
        cannot be answered from typed dates alone.
        """
        if self.raw is not None and ASSIGNMENTS in self.raw:
            raw = self.raw[ASSIGNMENTS].where(text_predicate)
            return parse_date_columns(raw, DATE_COLUMNS[ASSIGNMENTS])
        if typed_predicate is None:
            raise ValueError("this audit needs the raw assignment table; load with load_tables")
        return self.access_assignments.where(typed_predicate)

    def with_assignments(self, access_assignments: DataFrame,
                         raw_assignments: DataFrame | None = None) -> "AccessTables":
        """Same catalog and roster with another assignment table (e.g. a stream)."""
        raw = None
        if raw_assignments is not None:
            raw = dict(self.raw or {})
            raw[ASSIGNMENTS] = raw_assignments
        out = AccessTables(self.employees, self.applications, self.entitlements, access_assignments,
                           self.catalog_broadcast_max_rows, raw)
        out._small = self._small
        return out
