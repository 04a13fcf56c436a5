"""Reading and writing the four access tables, and SQL over them."""

from grantlens.sources.tables import (
    load_access_assignments,
    load_applications,
    load_catalog_tables,
    load_employees,
    load_entitlements,
    load_tables,
    read_raw,
    tables_from_raw,
    type_table,
)
from grantlens.sources.writers import read_written, write_dataset, write_tables
from grantlens.sources.sql import register_views, run_sql

__all__ = [
    "load_access_assignments",
    "load_applications",
    "load_catalog_tables",
    "load_employees",
    "load_entitlements",
    "load_tables",
    "read_raw",
    "read_written",
    "register_views",
    "run_sql",
    "tables_from_raw",
    "type_table",
    "write_dataset",
    "write_tables",
]
