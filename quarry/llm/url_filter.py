"""URL rules by host and path, behind a blocked Bloom filter.

A rule such as ``example.com/de/`` fits its host, every subdomain, and every
path that starts with the rule's path.  Each distinct URL is written as the
few keys that could equal a rule: its host suffixes, joined to its path cut at
the lengths that rule paths have.  The filter drops nearly all keys that are
no rule; a join on the exact key removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bloom import bloom_filter, may_contain
from quarry.sources.tables import table_path

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _possible(keys: DataFrame, bits: np.ndarray) -> DataFrame:
    """Rows of (url, keys) with the keys that the filter lets pass, exploded."""
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = shared.value
        for batch in batches:
            url, key, hashes = batch.columns
            hit = np.flatnonzero(may_contain(filled, hashes.flatten().to_numpy(zero_copy_only=False)))
            owner = np.repeat(np.arange(len(url)), np.diff(key.offsets.to_numpy()))[hit]
            yield pa.RecordBatch.from_arrays([url.take(pa.array(owner)), key.flatten().take(pa.array(hit))],
                                             names=["_url", "_key"])
    return keys.select("_url", "_keys", F.transform("_keys", lambda k: F.xxhash64(k)).alias("_hashes")).mapInArrow(
        probe, "_url string, _key string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has string columns ``verdict``, ``host`` and ``path``.  Of the
    rules that fit, the longest wins (then the longer host; a rule listed with
    both verdicts blocks).  A URL that no rule fits has a null rule and the
    verdict ``unlisted``; a null URL or one without ``://`` has empty host and
    path.  All pages stay, repeated ones too; other columns pass through,
    replaced where a name clashes.  An empty rule list fits nothing.
    """
    rule = F.concat("host", "path")
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .groupBy(rule.alias("_key")).agg(F.max("verdict").alias("_verdict"), F.max("host").alias("_host")))
    lengths = [r[0] for r in rules.where("path is not null").select(F.length("path")).distinct().collect()]
    labels = F.split("_h", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("_p") >= n, F.substring("_p", 1, n)) for n in lengths]),
                      lambda p: p.isNotNull()) if lengths else F.array().cast("array<string>")
    distinct = pages.select(F.col(f"`{url}`").alias("_url")).where(F.col("_url").contains("://")).distinct()
    keys = (distinct.select("_url", url_host(F.col("_url")).alias("_h"), url_path(F.col("_url")).alias("_p"))
            .select("_url", F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p)))).alias("_keys")))
    best = (_possible(keys, bloom_filter(listed.select(F.xxhash64("_key")))).join(listed, "_key")
            .groupBy("_url").agg(F.max(F.struct(F.length("_key"), F.length("_host"), "_key", "_verdict")).alias("_best")))
    return (pages.join(best, F.col(f"`{url}`") == F.col("_url"), "left")
            .withColumns({"host": url_host(F.col(f"`{url}`")), "path": url_path(F.col(f"`{url}`")), "rule": F.col("_best._key"),
                          "verdict": F.coalesce("_best._verdict", F.lit(unlisted))})
            .drop("_url", "_best"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the standing rule list on every crawled page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
