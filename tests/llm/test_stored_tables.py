"""Tables stored between two steps."""

from __future__ import annotations

import time
from pathlib import Path

from grantlens.llm.common import written


def test_shuffle_files_go_once_the_table_is_stored(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    left = lambda: {f.name for folder in folders for f in Path(folder).rglob("shuffle_*")}
    before = left()
    table = written(spark.range(1000).repartition(4, "id"))
    end = time.monotonic() + 30
    while left() - before and time.monotonic() < end:    # they are deleted in the background
        time.sleep(0.1)
    assert not left() - before
    assert table.count() == 1000
