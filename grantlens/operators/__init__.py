"""DataFrame operators of the access review: audits, counts, role mining, integrity
checks and breakdowns.  Each takes an :class:`~grantlens.model.AccessTables` bundle and
returns a lazy DataFrame; none collects, prints or caches."""

from __future__ import annotations

from importlib import resources

# Packages whose ``sql`` folder holds reference SQL beside the code of the queries.
_SQL_PACKAGES = ("grantlens.operators", "grantlens.plans", "grantlens.sources", "grantlens.streaming")


def _sql_files():
    for package in _SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            for p in folder.iterdir():
                if p.name.endswith(".sql"):
                    yield p.name[:-4], p


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns over the raw tables, used to
    test the Spark query.  Raises ``FileNotFoundError`` when there is none."""
    for found, path in _sql_files():
        if found == name:
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL for {name!r}")


def reference_sql_names() -> list[str]:
    return sorted(name for name, _ in _sql_files())
