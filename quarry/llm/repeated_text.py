"""Removing long byte strings that occur more than once in a corpus.

A byte goes if any string of ``length`` bytes over it also starts somewhere
else.  Strings are compared by prefix polynomial hashes, and where two places
agree, their common extension decides how much goes.  Sorting every suffix of
the corpus would write many times its size to disk, so the search is sparse:

1. Every string belongs to the anchor that its own content selects, its
   ``SEED``-byte piece with the smallest hash.  Equal strings select equal
   anchors, so only places with equal anchors need comparing.
2. Consecutive strings with one anchor form a stretch.  Stretches that occur
   again as a whole are settled by one comparison of hashes.
3. Only stretches that share an anchor but differ somewhere, at the edges of
   copied passages, are compared string by string.

Whole stretches are told apart by 64-bit hashes, single strings by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bloom import bloom_filter, may_contain
from quarry.llm.hashing import BASE, BYTE_CODES, Powers, SpanHasher, mix
from quarry.llm.text_batches import bounded_slices, text_bytes
from quarry.operators.lineage import cut
from quarry.session import fresh_path
from quarry.sources.tables import table_path

SEED = 64
# Anchors with more differing stretches than this are compared by shuffled hashes.
LARGE_GROUP = 20_000


def stretches(data: np.ndarray, at: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor in texts laid end to end.

    Returns the text, first start (within the text) and number of strings of
    each run, the hash of its anchor and the hash of all its bytes."""
    seed = min(SEED, length)
    width = length - seed + 1
    count = len(data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashed = SpanHasher(BYTE_CODES[data], powers)
    pieces = hashed.windows(seed)
    # Smallest hash of each window, the leftmost of equal ones: positions fill the low bits.
    places = (np.uint64(1) << np.uint64(max(24, len(pieces).bit_length()))) - np.uint64(1)
    least = pieces & ~places
    least |= np.arange(len(pieces), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach:width - reach + count])
    least &= places
    anchor = least.view(np.int64)
    # Strings must end within their text.
    whole = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(at) >= length)
    np.add.at(whole, at[long], 1)
    np.add.at(whole, at[long + 1] - length + 1, -1)
    whole = np.cumsum(whole[:count], dtype=np.int8) > 0
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    new[at[long]] = True
    first = np.flatnonzero(new)
    stop = np.flatnonzero(new | ~whole)
    n = np.append(stop, count)[np.searchsorted(stop, first) + 1] - first
    text = np.searchsorted(at, first, side="right") - 1
    union = mix(hashed.spans(first, first + n - 1 + length) + (n + (anchor[first] - first << 20)).astype(np.uint64))
    return text, first - at[text], n, mix(pieces[anchor[first]]).view(np.int64), union.view(np.int64)


def place_keys(text_key: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(text_key.view(np.uint64) + (start.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)).view(np.int64)


def _scan(texts: DataFrame, schema: str, work) -> DataFrame:
    """Run ``work(text keys, texts, powers)`` over bounded pieces of (text_key, text) rows."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for a, b in bounded_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                found = work(part.column(0).to_numpy(), part.column(1), powers)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in found], names=names)
    return texts.mapInArrow(run, schema)


def repeated_strings(key: np.ndarray, start: np.ndarray, data: np.ndarray, at: np.ndarray,
                     length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Among the strings of stretches laid end to end, those that occur twice,
    as runs: text key, first start and number.  Strings are sorted by hash, and
    neighbours with equal hashes are compared byte by byte."""
    n = np.diff(at) - length + 1
    owner = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    place = at[owner] + inside
    codes = SpanHasher(BYTE_CODES[data], powers).spans(place, place + length)
    order = np.argsort(codes, kind="stable")
    same = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    twice = np.zeros(len(owner), bool)
    for part in np.array_split(same, max(1, len(same) // 20_000)):
        left, right = order[part], order[part + 1]
        span = np.arange(length)
        equal = (data[place[left][:, None] + span] == data[place[right][:, None] + span]).all(axis=1)
        twice[left[equal]] = twice[right[equal]] = True
    found = np.flatnonzero(twice)
    breaks = np.flatnonzero((np.diff(found) > 1) | (np.diff(owner[found]) != 0)) + 1 if len(found) else np.zeros(0, int)
    first = np.concatenate([found[:1], found[breaks]])
    runs = np.diff(np.concatenate([np.zeros(len(found[:1]), int), breaks, [len(found)]]))[:len(first)]
    return key[owner[first]], (start[owner[first]] + inside[first]).astype(np.int32), runs.astype(np.int32)


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings in (text_key, text) rows: ``text_key``, the
    first ``start`` and the number ``n`` of strings.  Runs may overlap."""
    def count(keys: np.ndarray, column: pa.Array, powers: Powers):
        text, start, n, anchor, union = stretches(*text_bytes(column), length, powers)
        _, one, places = np.unique(union, return_index=True, return_counts=True)
        return anchor[one], union[one], places, keys[text[one]], start[one].astype(np.int32)
    kinds = (_scan(texts, "anchor long, union long, places long, text_key long, start int", count)
             .repartition("anchor").groupBy("anchor", "union")
             .agg(F.sum("places").alias("places"), F.min(F.struct("text_key", "start")).alias("one")))
    kinds = cut(kinds.withColumn("variants", F.count("*").over(Window.partitionBy("anchor")))
                .where("places > 1 or variants > 1"))
    settled, open_ = kinds.where("places > 1").select("union"), kinds.where("variants > 1")
    # One place of each kind stands for it among the stretches that share an anchor.
    chosen = open_.select("anchor", "variants", "one.*")
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(bloom_filter(settled))
    marks = spark.sparkContext.broadcast(bloom_filter(_scan_places(chosen)))

    def fetch(keys: np.ndarray, column: pa.Array, powers: Powers):
        data, at = text_bytes(column)
        text, start, n, _, union = stretches(data, at, length, powers)
        edge = may_contain(marks.value, place_keys(keys[text], start))
        hit = np.flatnonzero(edge | may_contain(known.value, union))
        first = at[text[hit]] + start[hit]
        held = [data[a:b].tobytes() if e else None for a, b, e in zip(first.tolist(), (first + n[hit] + length - 1).tolist(), edge[hit].tolist())]
        return keys[text[hit]], start[hit].astype(np.int32), n[hit].astype(np.int32), union[hit], pa.array(held, pa.binary())
    # Both kinds of places come from one pass over the texts.
    path = fresh_path(spark, "repeated-places")
    _scan(texts, "text_key long, start int, n int, union long, bytes binary", fetch).write.parquet(path)
    places = spark.read.parquet(path)
    whole = places.drop("bytes").join(settled, "union")
    near = (places.where("bytes is not null").select("text_key", "start", "bytes").dropDuplicates(["text_key", "start"])
            .join(chosen, ["text_key", "start"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held = Powers(), None
        def search(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            data = rows["bytes"].cast(pa.large_binary()).combine_chunks()
            at = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
            found = repeated_strings(rows["text_key"].to_numpy(), rows["start"].to_numpy(),
                                     np.frombuffer(data.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0], length, powers)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["text_key", "start", "n"])
        for batch in batches:
            for i in range(0, len(batch), 5000):
                part = pa.Table.from_batches([batch.slice(i, 5000)])
                held = part if held is None else pa.concat_tables([held, part])
                # All but the last anchor are complete.
                anchors = held["anchor"].to_numpy()
                ready = int(np.searchsorted(anchors, anchors[-1]))
                if ready:
                    yield search(held.slice(0, ready))
                    held = held.slice(ready)
        if held is not None:
            yield search(held)
    sorted_ = near.where(F.col("variants") <= LARGE_GROUP).repartition("anchor").sortWithinPartitions("anchor")
    partly = sorted_.select("text_key", "start", "bytes", "anchor").mapInArrow(compare, "text_key long, start int, n int")
    large = (near.where(F.col("variants") > LARGE_GROUP)
             .select("text_key", "start", F.posexplode(F.sequence(F.lit(1), F.octet_length("bytes") - length + 1)).alias("step", "from"), "bytes")
             .select("text_key", (F.col("start") + F.col("step")).alias("start"), F.sha2(F.substring("bytes", F.col("from"), F.lit(length)), 256).alias("string")))
    again = large.groupBy("string").count().where("count > 1").select("string")
    return (whole.select("text_key", "start", "n").unionByName(partly)
            .unionByName(large.join(again, "string").select("text_key", "start", F.lit(1).alias("n"))))


def _scan_places(chosen: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(place_keys(*(c.to_numpy() for c in batch.columns)))], names=["key"])
    return chosen.select("text_key", "start").mapInArrow(keys, "key long")


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200,
                   whole_characters: bool = False) -> DataFrame:
    """Append ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary) and
    ``kept_sha256`` to every document.

    Every byte goes that a string of ``length`` bytes covers which also starts
    anywhere else, in the same text included; strings never cross texts and
    are judged on the input.  ``n_spans`` counts the removed runs.  ``kept`` is
    null where nothing was removed (the text is whole); it is binary, since a
    cut may part a character; with ``whole_characters`` all bytes of such a
    character go, so that ``kept`` is text again.  Null texts are empty; repeated rows remove each
    other.  Other columns pass through, replaced where a name clashes.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    keyed = docs.select(F.xxhash64(value).alias("text_key"), value.alias("text"))
    spans = cut(repeated_runs(keyed, length).groupBy("text_key")
                .agg(F.collect_set(F.struct("start", "n")).alias("runs")))
    touched = docs.sparkSession.sparkContext.broadcast(bloom_filter(spans.select("text_key")))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(touched.value, batch.column(0).to_numpy())))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, value, runs in zip(*batch.columns):
                data, runs = value.as_py().encode(), runs.values
                start = runs.field("start").to_numpy()
                cover = np.zeros(len(data) + 1, np.int32)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + runs.field("n").to_numpy() + length - 1, -1)
                gone, raw = np.cumsum(cover[:-1]) > 0, np.frombuffer(data, np.uint8)
                if whole_characters:
                    first = np.flatnonzero((raw & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(raw)))
                kept = raw[~gone].tobytes()
                out.append((key.as_py(), int(gone.sum()), int(gone[0]) + int((np.diff(gone.view(np.int8)) > 0).sum()),
                            kept, hashlib.sha256(kept).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                 names=["_key", "n_removed", "n_spans", "kept", "kept_sha256"])
    cleaned = (keyed.mapInArrow(select, keyed.schema).dropDuplicates(["text_key"]).join(spans, "text_key")
               .select("text_key", "text", "runs")
               .mapInArrow(clean, "_key long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
    made = {"n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"}
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in made], F.octet_length(value).cast("long").alias("n_bytes"),
                       F.sha2(value, 256).alias("_whole"), F.xxhash64(value).alias("_key"))
    return (rows.join(cleaned, "_key", "left").withColumn("kept_sha256", F.coalesce("kept_sha256", "_whole"))
            .fillna(0, ["n_removed", "n_spans"]).drop("_key", "_whole"))


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes removed as repeats, their runs, a digest of the rest."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
