"""One location has one spelling."""

from __future__ import annotations

import pytest

from grantlens.plans.publish import check_target
from grantlens.sources.paths import overlap, plain_path


def test_spellings(monkeypatch, tmp_path):
    assert plain_path("file:///data/x/") == plain_path("file:/data/x") == plain_path("/data/x") == "/data/x"
    before = plain_path("hdfs://host/x/")
    monkeypatch.chdir(tmp_path)
    assert plain_path("hdfs://host/x") == before == "hdfs://host/x"


def test_overlap():
    assert overlap("/data/x", "file:///data/x/y") and not overlap("/data/x", "/data/xy")
    with pytest.raises(ValueError):
        check_target("/data/x", "file:///data")
