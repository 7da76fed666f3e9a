"""Current items and hourly item counts kept up to date from crawl snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.stories import ITEM_COLUMNS
from quarry.sources.schemas import STORIES
from quarry.streaming.changelog import (
    file_stream, read_changelog, start_changelog, use_rocksdb_state)


def _latest_snapshot(items: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the snapshot with the greatest ``crawled_at`` seen so far
    (kept in the state store; an older snapshot arriving late loses)."""
    fields = ["crawled_at"] + [c for c in columns if c not in ("id", "crawled_at")]
    return (items.groupBy("id").agg(F.max(F.struct(*fields)).alias("_s"))
            .select("id", "_s.*"))


def start_story_latest(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True,
                       partitions: int | None = None) -> StreamingQuery:
    """Upsert every micro batch of snapshots into the current items changelog."""
    use_rocksdb_state(spark)
    items = file_stream(spark, landing, STORIES, files_per_batch)
    return start_changelog(_latest_snapshot(items, ITEM_COLUMNS), out_path, checkpoint,
                           "id", ["crawled_at"], available_now=available_now,
                           partitions=partitions)


def current_story_items(spark: SparkSession, out_path: str) -> DataFrame:
    """The current items table: one row per id, all columns as stored."""
    return read_changelog(spark, out_path, "id", ["crawled_at"]).select(*ITEM_COLUMNS)


def start_story_counts_hourly(spark: SparkSession, landing: str, out_path: str,
                              checkpoint: str, files_per_batch: int = 1,
                              available_now: bool = True,
                              partitions: int | None = None) -> StreamingQuery:
    """Track each id's latest type and posting hour; late and repeated
    snapshots update the id instead of adding to a count."""
    use_rocksdb_state(spark)
    items = file_stream(spark, landing, STORIES, files_per_batch)
    return start_changelog(_latest_snapshot(items, ["id", "type", "timestamp", "crawled_at"]),
                           out_path, checkpoint, "id", ["crawled_at"], available_now=available_now,
                           partitions=partitions)


def current_story_counts_hourly(spark: SparkSession, out_path: str) -> DataFrame:
    """Distinct ids per current type and posting hour."""
    latest = read_changelog(spark, out_path, "id", ["crawled_at"])
    return (latest.groupBy("type",
                           F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
                           .alias("hour"))
            .agg(F.count("*").alias("items")))


STREAM_STORY_COUNTS_HOURLY_SQL = """
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC) AS rn FROM stories)
  WHERE rn = 1)
SELECT type, date_trunc('hour', timestamp) AS hour, count(*) AS items FROM cur GROUP BY 1, 2
"""
