"""Daily rental counts and the set of open rentals, from streamed row versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.dates import parse_ts
from quarry.sources.schemas import RENTAL
from quarry.streaming.changelog import (
    file_stream, read_changelog, start_changelog, use_rocksdb_state)

COPY_DAY = ["inventory_id", "day"]
RENTAL_VERSION = ["updated", "last_update"]


def start_rental_daily_counts(spark: SparkSession, landing: str, out_path: str,
                              checkpoint: str, files_per_batch: int = 1,
                              available_now: bool = True,
                              partitions: int | None = None) -> StreamingQuery:
    """Count distinct rentals per copy and day of the rental.

    Each rental_id is admitted once (its first row with a parsable date;
    later versions and repeats are dropped by the deduplication state) and
    added to its own day's count however late it arrives.  Stores are looked
    up on reading, so a copy may enter the inventory after its rentals."""
    use_rocksdb_state(spark)
    rows = file_stream(spark, landing, RENTAL, files_per_batch)
    first = (rows.select("rental_id", "inventory_id",
                         parse_ts(F.col("rental_date")).alias("rental_ts"))
             .where(F.col("rental_ts").isNotNull())
             .dropDuplicates(["rental_id"]))
    daily = (first.groupBy("inventory_id", F.to_date("rental_ts").alias("day"))
             .agg(F.count("*").alias("rentals")))
    return start_changelog(daily, out_path, checkpoint, COPY_DAY, available_now=available_now,
                           partitions=partitions)


def current_rental_daily_counts(spark: SparkSession, out_path: str,
                                inventory: DataFrame) -> DataFrame:
    """Rentals per store and day, by the inventory as it stands now."""
    return (read_changelog(spark, out_path, COPY_DAY)
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", "day").agg(F.sum("rentals").alias("rentals")))


def start_open_rentals(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True,
                       partitions: int | None = None) -> StreamingQuery:
    """Keep per rental_id the version with the greatest ``last_update``; an
    older version arriving late cannot reopen a returned rental."""
    use_rocksdb_state(spark)
    rows = file_stream(spark, landing, RENTAL, files_per_batch)
    version = F.struct(parse_ts(F.col("last_update")).alias("updated"),
                       F.col("last_update"), F.col("return_date"), F.col("rental_date"),
                       F.col("inventory_id"), F.col("customer_id"))
    latest = (rows.groupBy("rental_id").agg(F.max(version).alias("_v"))
              .select("rental_id", "_v.*"))
    return start_changelog(latest, out_path, checkpoint, "rental_id", RENTAL_VERSION, available_now=available_now,
                           partitions=partitions)


def current_open_rentals(spark: SparkSession, out_path: str) -> DataFrame:
    """Rentals whose current version has no return date and a parsable
    rental date."""
    latest = read_changelog(spark, out_path, "rental_id", RENTAL_VERSION)
    open_ = (F.col("return_date").isNull() | (F.col("return_date") == ""))
    return (latest.where(open_)
            .select("rental_id", "inventory_id", "customer_id",
                    parse_ts(F.col("rental_date")).alias("rental_ts"))
            .where(F.col("rental_ts").isNotNull()))


RENTAL_STREAM_DAILY_COUNTS_SQL = """
SELECT i.store_id, CAST(try_strptime(r.rental_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
       count(DISTINCT r.rental_id) AS rentals
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE try_strptime(r.rental_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

RENTAL_STREAM_OPEN_RENTALS_SQL = """
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (
      PARTITION BY rental_id
      ORDER BY try_strptime(last_update, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, last_update DESC)
    AS rn FROM rental) WHERE rn = 1)
SELECT rental_id, inventory_id, customer_id,
       try_strptime(rental_date, '%Y-%m-%d %H:%M:%S') AS rental_ts
FROM cur
WHERE (return_date IS NULL OR return_date = '')
  AND try_strptime(rental_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
