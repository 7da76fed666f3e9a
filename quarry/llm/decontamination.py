"""Finding and removing benchmark passages in training texts.

Every window of ``window`` consecutive words of a benchmark item (an item
with fewer words is one window) goes into a hash set that is broadcast to the
tasks.  One pass over the training texts looks up each of their windows,
compares every hit word by word, and notes the words covered and the items.

The set is broadcast in blocks of at most ``block_bytes`` of benchmark text.
A benchmark beyond one block is scanned block after block, with a checkpoint
between them, so that executors hold one block at a time.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import Powers, SpanHasher, mix
from quarry.llm.text_batches import append_text_columns, text_bytes
from quarry.llm.words import ALPHANUMERIC, Words
from quarry.operators.lineage import cut
from quarry.sources.tables import table_path

FILTER_BITS = 20


class WindowSet:
    """Windows of benchmark items by hash, with their words and items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, Powers())
        found: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
        for i, (name, _) in enumerate(items):
            first, last = int(words.first[i]), int(words.first[i + 1])
            size = min(window, last - first)
            if size:
                for at, code in enumerate(window_codes(words.code[first:last], size, Powers())):
                    text = words.text(first + at, first + at + size)
                    names = found.setdefault(size, {}).setdefault(int(code), (text, set()))[1]
                    if name is not None:
                        names.add(name)
        # By window size: sorted hashes, a small bit table in front of them, texts and items.
        self.by_size = {}
        for size, windows in found.items():
            codes = np.array(sorted(windows), np.uint64)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[codes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_size[size] = (codes, maybe, [windows[int(c)][0] for c in codes],
                                  [sorted(windows[int(c)][1]) for c in codes])


def window_codes(codes: np.ndarray, size: int, powers: Powers) -> np.ndarray:
    return mix(SpanHasher(codes, powers).windows(size))


def _scanner(windows: WindowSet):
    powers = Powers()

    def scan(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, ALPHANUMERIC, powers)
        runs: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for size, (codes, maybe, known, names) in windows.by_size.items():
            here = window_codes(words.code, size, powers)
            at = np.flatnonzero(maybe[here >> np.uint64(64 - FILTER_BITS)])
            place = np.minimum(np.searchsorted(codes, here[at]), len(codes) - 1)
            same = codes[place] == here[at]
            at, place = at[same], place[same]
            doc = np.searchsorted(words.first, at, side="right") - 1
            whole = at + size <= words.first[doc + 1]
            for a, p, d in zip(at[whole].tolist(), place[whole].tolist(), doc[whole].tolist()):
                if words.text(a, a + size) == known[p]:
                    start = a - int(words.first[d])
                    if runs[d] and runs[d][-1]["start"] <= start <= runs[d][-1]["end"]:
                        runs[d][-1]["end"] = max(runs[d][-1]["end"], start + size)
                    else:
                        runs[d].append({"start": start, "end": start + size})
                    items[d].update(names[p])
        run = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(np.diff(words.first), pa.int64()), pa.array(runs, run),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
    return scan


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         item: str = "item_id", item_text: str = "text", window: int = 13,
                         block_bytes: int = 16_000_000) -> DataFrame:
    """Append ``n_words``, ``hit_words`` and ``hit_items`` to every document.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z
    lower-cased.  ``hit_words`` holds the sorted positions (from 0) of words
    inside any occurrence of a benchmark window, ``hit_items`` the sorted ids
    (as strings) of the items with an occurring window.  Null and empty texts
    have no words and no hits; items without words match nothing; an item
    without id marks words but names no item; repeated items count once.
    Other columns pass through, replaced where a name clashes.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    out, parts = docs, []
    for k in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        known = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in mine.collect()], window))
        out = append_text_columns(
            out.withColumn("_scanned", F.col(f"`{text}`")), "_scanned",
            f"n_words long, _runs_{k} array<struct<start:int,end:int>>, _items_{k} array<string>",
            lambda known=known: _scanner(known.value)).drop("_scanned")
        parts.append(k)
        if blocks > 1:
            out = cut(out)
    covered = [F.flatten(F.transform(f"_runs_{k}", lambda r: F.sequence(r["start"], r["end"] - 1))) for k in parts]
    def union(arrays: list[Column]) -> Column:
        return F.array_sort(F.array_distinct(reduce(F.concat, arrays)))
    return (out.withColumns({"hit_words": union(covered), "hit_items": union([F.col(f"_items_{k}") for k in parts])})
            .drop(*[f"_{name}_{k}" for k in parts for name in ("runs", "items")]))


def is_contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` words of the document is a benchmark's."""
    hits = F.size("hit_words")
    return (hits > 0) & (share * hits >= F.col("n_words"))


def remove_hit_spans(marked: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the text without its benchmark words.

    Each run of hit words goes, with what stands between them; a text without
    hits stays as it is, null included."""
    def make():
        powers = Powers()

        def clean(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
            words, (raw, at) = Words(texts, ALPHANUMERIC, powers), text_bytes(texts)
            out = []
            for i, (value, hit) in enumerate(zip(texts, hits.to_pylist())):
                if hit:
                    hit = np.array(hit) + words.first[i]
                    cuts = np.flatnonzero(np.diff(hit) > 1)
                    firsts, lasts = hit[np.r_[0, cuts + 1]], hit[np.r_[cuts, len(hit) - 1]]
                    edges = [at[i], *np.c_[words.start[firsts], words.end[lasts]].ravel(), at[i + 1]]
                    out.append(b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
                else:
                    out.append(value.as_py())
            return [pa.array(out, pa.string())]
        return clean
    order = marked.columns
    return append_text_columns(marked, text, f"`{text}` string", make, also=("hit_words",)).select(*[f"`{c}`" for c in order])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words of benchmark items, those items, the verdict."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    marked = mark_benchmark_words(docs, spark.read.parquet(table_path(root, "benchmark")))
    return marked.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                         F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         is_contaminated().alias("contaminated"))
