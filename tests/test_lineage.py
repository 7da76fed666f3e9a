"""Checkpoints leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from quarry.operators.lineage import cut


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_shuffle_files_go_with_the_lineage(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    kept = cut(counts)
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    # Both the result and the query that it came from can still be read.
    assert sorted(kept.collect()) == sorted(counts.collect())
    assert kept.count() == 7
