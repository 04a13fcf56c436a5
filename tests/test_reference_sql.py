"""Every query with reference SQL returns exactly the rows DuckDB computes from the
same raw tables, on the small tables and on the ones with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from grantlens import jobs
from grantlens.operators import reference_sql, reference_sql_names

from compare import assert_same, duck
from table_folders import data_root

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    location = os.path.join(data_root(), folder)
    if not os.path.isdir(location):
        pytest.skip(f"{location} not present")
    expected = duck(location, reference_sql(name))
    assert_same(getattr(jobs, name)(spark, location), expected)
