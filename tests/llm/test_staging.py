"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time

from changeflow.llm.staging import staged


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(k).getName() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_")}


def test_shuffle_files_go_when_a_table_is_staged(spark):
    before = shuffle_files(spark)
    table = staged(spark.range(1000).groupBy("id").count(), "counts")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
