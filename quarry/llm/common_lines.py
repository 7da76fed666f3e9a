"""Removing lines that many documents share, from batches of documents.

``LineRuns`` remembers lines as an append-only store does: each batch of
documents leaves a run, a table of line keys sorted into buckets, and runs of
one level are merged into one of the next level when there are ``fanout`` of
them.  All runs have the same buckets, so Spark joins and merges them bucket by
bucket without a shuffle.

A run holds, per key, in how many documents it was found and the largest
document id among them.  A batch first drops the lines about which the runs
already know all that matters (an anti-join: enough documents, and one with a
larger id), then adds the others as its own run.  So lines found everywhere
stop adding rows, and the order of batches does not change the result; adding
the newest documents first is fastest.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from quarry.llm.text_batches import append_text_columns, bounded_slices
from quarry.session import fresh_path
from quarry.sources.tables import table_path

BLANKS = " \t\n\v\f\r"


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts in order, and the n + 1 numbers of each text's first line."""
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    return lines.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy())]).astype(np.int64)


def line_keys(docs: DataFrame, key: str, text: str, least_length: int) -> DataFrame:
    """One row per line of ``least_length`` characters or more: the document's id
    and a hash of its text, the line's number and 128-bit key, and whether the
    document holds it for the first time.  Keys ignore blanks around the line
    and the case of A to Z."""
    schema = StructType([StructField("doc", docs.schema[key].dataType),
                         *_parse_datatype_string("text_key long, line int, key binary, first boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in bounded_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                lines, first = split_lines(part.column(2))
                lines = pc.ascii_lower(pc.ascii_trim(lines, characters=BLANKS))
                long = np.flatnonzero(pc.greater_equal(pc.utf8_length(lines), least_length))
                keys = [hashlib.blake2b(line, digest_size=16).digest() for line in lines.take(long).cast(pa.large_binary()).to_pylist()]
                owner = np.searchsorted(first, long, side="right") - 1
                seen = set()
                new = [not (pair in seen or seen.add(pair)) for pair in zip(owner.tolist(), keys)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array((long - first[owner]).astype(np.int32)),
                     pa.array(keys, pa.binary()), pa.array(new, pa.bool_())], names=schema.names)
    return docs.select(F.col(f"`{key}`"), F.xxhash64(f"`{text}`"), F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


class LineRuns:
    """Sorted runs of the lines of all documents added so far.

    Runs are tables in the shared folder for checkpoints; ``close`` removes
    their names from the catalog.  ``buckets`` defaults to the session's number
    of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, enough: int = 3, least_length: int = 20, fanout: int = 2,
                 buckets: int | None = None) -> None:
        self.spark, self.enough, self.least_length, self.fanout = spark, enough, least_length, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Add a batch of documents, each row being one.  Null ids count as the smallest."""
        own = (line_keys(docs, key, text, self.least_length).groupBy("key")
               .agg(F.count_if("first").alias("documents"), F.max("doc").alias("last")))
        for run in self._runs():
            known = self.spark.table(run).where(F.col("documents") >= self.enough).select("key", F.col("last").alias("known"))
            settled = F.coalesce(F.col("last") <= F.col("known"), F.col("last").isNull())
            own = own.alias("own").join(known.alias("known"), (F.col("own.key") == F.col("known.key")) & settled, "left_anti")
        self._store(0, own)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            self._merge(self.levels[level], level + 1)
            level += 1

    def common_lines(self) -> DataFrame:
        """Keys found in enough documents, with the largest id among those."""
        if len(self._runs()) > 1:
            self._merge(self._runs(), len(self.levels))
        # Read as plain files: joins with buckets can't spread a line that fills a third of all rows.
        run = self.spark.table(self._runs()[0])
        return (self.spark.read.schema(run.schema).parquet(*run.inputFiles())
                .where(F.col("documents") >= self.enough).select("key", "last"))

    def close(self) -> None:
        self._forget(self._runs())

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql("DROP TABLE IDENTIFIER(:run)", args={"run": run})
        self.levels = [[run for run in level if run not in runs] for level in self.levels]

    def _store(self, level: int, rows: DataFrame) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", fresh_path(self.spark, "line-run")).saveAsTable(name))
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)

    def _merge(self, runs: list[str], level: int) -> None:
        runs = list(runs)
        merged = self.spark.table(runs[0])
        for run in runs[1:]:
            other = self.spark.table(run).select("key", F.col("documents").alias("more"), F.col("last").alias("other"))
            merged = (merged.join(other, "key", "full")
                      .select("key", (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents"),
                              F.greatest("last", "other").alias("last")))
        self._store(level, merged)
        self._forget(runs)


def drop_common_lines(docs: DataFrame, runs: LineRuns, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Append ``n_lines``, ``n_dropped`` and ``kept`` to every document.

    Lines that the runs found in enough documents go, but stay in the document
    with the largest id (in all rows that share it); every other line stays.
    Lines are parted by line feeds only.  Null and empty texts are one empty
    line, and ``kept`` is never null.  Other columns pass through unless they
    have the name of a new one."""
    found = line_keys(docs, key, text, runs.least_length).join(runs.common_lines(), "key").where(~F.col("doc").eqNullSafe(F.col("last")))
    path = fresh_path(docs.sparkSession, "dropped-lines")
    found.groupBy("doc", "text_key").agg(F.collect_set("line").alias("_dropped")).write.parquet(path)
    dropped = docs.sparkSession.read.parquet(path).withColumnsRenamed({"doc": "_doc", "text_key": "_text_key"})
    rows = docs.join(dropped, F.col(f"`{key}`").eqNullSafe(F.col("_doc")) & (F.xxhash64(f"`{text}`") == F.col("_text_key")), "left")

    def make():
        def compute(texts: pa.Array, dropped: pa.Array) -> list[pa.Array]:
            lines, first = split_lines(texts)
            count = pc.fill_null(pc.list_value_length(dropped), 0).to_numpy()
            gone = np.zeros(len(lines), bool)
            gone[np.repeat(first[:-1], count) + dropped.flatten().to_numpy()] = True
            at = np.concatenate([[0], np.cumsum(~gone)])[first]
            kept = pc.binary_join(pa.LargeListArray.from_arrays(at, lines.filter(pa.array(~gone))), pa.scalar("\n", pa.large_string()))
            return [pa.array(np.diff(first)), pa.array(count.astype(np.int64)), kept.cast(pa.string())]
        return compute
    return (append_text_columns(rows.drop("_doc", "_text_key"), text, "n_lines long, n_dropped long, kept string", make, also=("_dropped",))
            .drop("_dropped"))


def table_batches(spark: SparkSession, path: str, count: int) -> Iterator[DataFrame]:
    """The files of a Parquet table in at most ``count`` batches, last files first."""
    files = sorted(spark.read.parquet(path).inputFiles(), reverse=True)
    size = max(1, math.ceil(len(files) / count))
    for at in range(0, len(files), size):
        yield spark.read.parquet(*files[at:at + size])


def shared_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many go as shared ones, and a digest of the rest."""
    path = table_path(root, "documents")
    runs = LineRuns(spark)
    for batch in table_batches(spark, path, 4):
        runs.add(batch)
    cleaned = drop_common_lines(spark.read.parquet(path).select("doc_id", "text"), runs)
    runs.close()
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
