"""File and catalog sources and sinks.

Readers always take a declared schema.  Writers never delete data: file sinks
refuse to write into an existing folder, and a named table is "replaced" by
writing the new result to a fresh location and repointing the (external)
catalog entry at it, so an earlier result is never removed by a later run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Write modes that never remove existing data.
SAFE_MODES = ("errorifexists", "error", "append")


def _safe(mode: str) -> str:
    if mode.lower() not in SAFE_MODES:
        raise ValueError(f"write mode {mode!r} could delete existing data; "
                         f"use one of {SAFE_MODES} and a new folder per run")
    return mode


# Options shared by CSV reading and writing: one header line, RFC-4180 style
# doubled quotes, no multi-line fields, and no silent trimming of values.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV binding columns by position to ``schema``.

    The header line is skipped, not matched against the schema.  Extra trailing
    fields are dropped, missing ones and unparsable numbers become null, and
    both LF and CRLF line endings are accepted.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return (reader.option("enforceSchema", "true")
                  .option("mode", "PERMISSIVE")
                  .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              single_file: bool = False) -> None:
    """Write CSV with a header and LF line endings.

    ``single_file`` gathers a small, already ordered result into one file;
    ``coalesce(1)`` reads the ordered partitions in sequence, so the order is
    kept without another shuffle.  Only use it for results of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(_safe(mode)).options(**_CSV_OPTIONS)
        .option("lineSep", "\n")
        .option("nullValue", "")
        .csv(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON documents (one per line) with a declared schema; fields not
    in the schema are ignored and malformed documents become null rows."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def cluster_for_partitioned_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partition rows on the partition columns before a partitioned
    write.  Ranges come from a sample, so a partition value holding a third of
    the rows is spread over several tasks, while each task writes to only a
    few partition folders instead of every task writing a file into every
    folder."""
    extra = [c for c in df.columns if c not in partition_by][:1]
    return df.repartitionByRange(*partition_by, *extra)


def table_root(spark: SparkSession) -> str:
    """Folder under which saved tables keep their data: the warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, replacing an earlier table
    saved under that name, and return the table as saved.

    The data goes to a new folder ``<warehouse>/<name>/<run id>``; the table
    entry is then dropped (an external table's files stay) and recreated over
    the new folder.  A managed table of the same name is refused rather than
    dropped, since dropping it would delete its data.
    """
    spark = df.sparkSession
    location = f"{table_root(spark)}/{name}/{uuid.uuid4().hex}"
    if partition_by:
        df = cluster_for_partitioned_write(df, partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    _point_table(spark, name, location, "parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _point_table(spark: SparkSession, name: str, location: str, source: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"refusing to replace managed table {name!r}")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path=location, source=source)


def write_keyed_text(df: DataFrame, key: Column, value: Column, path: str,
                     order: list[Column], mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines sorted by ``order``.

    The sort is a range-partitioned global sort, so part files are in key
    order and each part is sorted: concatenating the parts in name order gives
    the whole ordered output without funnelling it through one task.
    """
    (df.orderBy(*order)
       .select(F.concat_ws("\t", key, value).alias("value"))
       .write.mode(_safe(mode)).text(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    if partition_by:
        df = cluster_for_partitioned_write(df, partition_by)
    writer = df.write.mode(_safe(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_keyed_text(df: DataFrame, key: Column, value: Column, name: str, order: list[Column]) -> DataFrame:
    """Write ``key<TAB>value`` lines to a new folder and let the catalog table
    ``name`` stand for it, in place of an earlier run's report.  Returns the
    lines as written, in the column ``value``."""
    location = f"{table_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    write_keyed_text(df, key, value, location, order)
    _point_table(df.sparkSession, name, location, "text")
    return df.sparkSession.table(name)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is an existing folder, in whatever store it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        raise FileNotFoundError(path)
    if not store.getFileStatus(folder).isDirectory():
        raise NotADirectoryError(path)
