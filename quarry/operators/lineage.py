"""Cutting lineage with reliable checkpoints in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_root

# Whether Spark deletes the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_checkpoints(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/quarry-rdd")


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with
    its lineage cut; a lost executor then recomputes nothing before it.

    The shuffle files that led to it are deleted at once, since nothing reads
    them again.  Otherwise those of all rounds of an iterative job would stay on
    the executors' disks until the driver happens to collect its garbage."""
    spark = df.sparkSession
    prepare_checkpoints(spark)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new query, which takes up the setting
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
