"""Keyed upserts into a Parquet table that rewrite only what they change.

A table is a folder of loads, ``_load=000001``, ``_load=000002``, ...  Each
holds the partitions that it wrote, and a list of the same number under
``lists`` names the folders that make up the table after it: new ones of this
load and unchanged ones of earlier loads.  A load counts only once its list is
committed, so a run that dies half way leaves the table as it was.

A merge reads keys and versions of the stored rows to find the incoming rows
that are new or newer, and rewrites the partitions that these enter or leave.
Merging the same rows again writes nothing, and an older version of a row never
replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.lineage import cut
from quarry.operators.relational import latest_per_key
from quarry.sources.files import cluster_for_partitioned_write
from quarry.sources.folders import child_folders, complete_folders

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for null


def load_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/_load={number:06d}"


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders, relative to ``path``, that make up the table now."""
    lists = complete_folders(spark, f"{path}/lists")
    return sorted(r[0] for r in spark.read.text(f"{path}/lists/{lists[-1]}").collect()) if lists else []


def _read(spark: SparkSession, path: str, folders: list[str], schema: StructType | None = None) -> DataFrame:
    reader, places = spark.read.option("basePath", path), [f"{path}/{folder}" for folder in folders]
    if schema is None:
        return reader.parquet(*places).drop("_load")
    if not places:
        return spark.createDataFrame([], schema)
    return reader.schema(schema).parquet(*places).select(*[f"`{name}`" for name in schema.names])


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as of the last committed load, or None if there is none."""
    folders = current_folders(spark, path)
    return _read(spark, path, folders) if folders else None


def _same(keys: list[str], left: str, right: str) -> Column:
    """Whether two rows have the same key; null is a key like others."""
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return same


def upsert_latest(spark: SparkSession, path: str, incoming: DataFrame,
                  key: str | Sequence[str], order: str,
                  partition_by: str | None = None) -> DataFrame:
    """Merge ``incoming`` into the table at ``path``: per key, the row with
    the greatest ``order`` wins.  Returns the table after the merge.

    ``partition_by`` names a column of dates or whole numbers with few values,
    by which the table is stored; without it every change rewrites the table."""
    path, keys = path.rstrip("/"), [key] if isinstance(key, str) else list(key)
    folders = current_folders(spark, path)
    part = F.concat(F.lit(f"{partition_by}="), F.coalesce(F.col(partition_by).cast("string"), F.lit(NO_VALUE))) if partition_by else F.lit("")
    rows, kept = latest_per_key(incoming, keys, order), []
    if folders:
        stored = _read(spark, path, folders, incoming.schema)
        known = stored.select(*keys, F.col(order).alias("_order"), part.alias("_left"))
        newer = F.col("_left").isNull() | (F.col(order) > F.col("_order")) | (F.col("_order").isNull() & F.col(order).isNotNull())
        news = cut(rows.alias("new").join(known.alias("old"), _same(keys, "new", "old"), "left").where(newer)
                   .select("new.*", "_left", part.alias("_entered")))
        changed = {r[0] for r in news.select(F.explode(F.array("_left", "_entered"))).distinct().collect()}
        if not changed:
            return stored
        kept = [f for f in folders if f.partition("/")[2] not in changed]
        rows = news.drop("_left", "_entered")
        if len(kept) < len(folders):
            old = _read(spark, path, [f for f in folders if f not in kept], incoming.schema)
            rows = old.alias("old").join(rows.alias("new"), _same(keys, "old", "new"), "left_anti").unionByName(rows)
    # A dead run's folder stays as it is; its number is never used again.
    number = 1 + max([int(name[6:]) for name in child_folders(spark, path) if name.startswith("_load=")], default=0)
    target = load_path(path, number)
    if partition_by:
        cluster_for_partitioned_write(rows, [partition_by]).write.partitionBy(partition_by).parquet(target)
    else:
        rows.write.parquet(target)
    load = target.rpartition("/")[2]
    written = [f"{load}/{name}" for name in child_folders(spark, target)] if partition_by else [load]
    now = kept + written
    spark.createDataFrame([(f,) for f in now], "folder string").coalesce(1).write.text(f"{path}/lists/{number:06d}")
    return _read(spark, path, now, incoming.schema)
