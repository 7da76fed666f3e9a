"""Documents linked by the Jaccard similarity of their word n-grams.

A set-similarity join that reports connected classes of documents.

* Sets that share no slice of their tokens with any other are done at once.
  Two similar sets share none with a probability of about 1e-12 at most; all
  later steps are exact.
* Tokens (n-gram hashes) are ordered from rare to frequent by a sketch of
  their counts over all documents.  Two similar sets share a token among the
  first few of each, so only these go into the inverted index.
* Index lists are cut into blocks by token position.  A set further down its
  own order than similarity allows cannot match, so whole blocks are skipped.
* Answers are derived instead of computed where a similar set has them: once
  two sets are linked they share their class, and a set is compared only with
  members of other classes.  A list of thousands of near copies needs a few
  comparisons per member, not all pairs, and still no link is lost.

Equal sets are one set from the start, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bloom import bloom_filter, may_contain
from quarry.llm.hashing import Powers, SpanHasher, mix
from quarry.llm.likely_partners import crowds
from quarry.llm.near_copies import differences, group_links, near_groups
from quarry.llm.text_batches import append_text_columns, bound_batches, bounded_slices
from quarry.llm.words import BLANK_SEPARATED, Words
from quarry.operators.graph import connected_components
from quarry.operators.lineage import cut
from quarry.sources.tables import table_path

SKETCH_BITS, SKETCH_PARTS = 20, 64
POSITIONS_PER_BLOCK = 16
SHORT_WORK = 5000


def shingle_sets(texts: pa.Array, size: int, powers: Powers) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer than
    ``size`` words has its whole sequence as one n-gram."""
    words = Words(texts, BLANK_SEPARATED, powers)
    windows = mix(SpanHasher(words.code, powers).windows(size))
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            mine = np.sort(windows[a:b - size + 1])
            sets.append(mine[np.concatenate([[True], mine[1:] != mine[:-1]])])
        elif b > a:
            sets.append(mix(SpanHasher(words.code[a:b], powers).windows(b - a)))
        else:
            sets.append(windows[:0])
    return sets


def token_counts_sketch(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How often tokens occur in all documents, by their leading bits.

    Every task adds up one array of fixed size; Spark sums the arrays part by
    part, so 4 MB reach the driver for any number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, powers = np.zeros(1 << SKETCH_BITS, np.uint32), Powers()
        for batch in batches:
            for a, b in bounded_slices(batch.column(0)):
                sets = shingle_sets(batch.column(0).slice(a, b - a), size, powers)
                total += np.bincount((np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                     minlength=len(total)).astype(np.uint32)
        parts = total.reshape(SKETCH_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                         names=["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in part["counts"])
        total = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
        return pa.table({"part": part["part"][:1], "counts": [total.tobytes()]})
    rows = (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add, "part int, counts binary").collect())
    empty = bytes(4 * (1 << SKETCH_BITS) // SKETCH_PARTS)
    found = {r["part"]: bytes(r["counts"]) for r in rows}
    return np.frombuffer(b"".join(found.get(i, empty) for i in range(SKETCH_PARTS)), np.uint32)


def set_key(tokens: np.ndarray) -> int:
    """One number for a set of tokens, equal for equal sets."""
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def keyed_documents(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Append ``n_shingles`` and ``set_key``, which is null for empty sets."""
    def make():
        powers = Powers()

        def keys(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, size, powers)
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())]
        return keys
    return append_text_columns(docs, text, "n_shingles long, set_key long", make)


def likely_crowds(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_key`` and ``crowd`` of the sets that may have a similar one."""
    def keyed_sets(batch: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        powers = Powers()
        for a, b in bounded_slices(batch):
            yield from ((set_key(s), s) for s in shingle_sets(batch.slice(a, b - a), size, powers) if len(s))
    return crowds(texts, percent, keyed_sets)


def full_sets(texts: DataFrame, wanted: DataFrame, size: int,
              shorten: Callable[[np.ndarray], np.ndarray] = lambda tokens: tokens) -> DataFrame:
    """All ``tokens`` of the texts (text_key, text) whose key is in the only
    column of ``wanted``, or what ``shorten`` makes of them.  A Bloom filter
    drops other texts before any shuffle."""
    bits = texts.sparkSession.sparkContext.broadcast(bloom_filter(wanted))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(bits.value, batch.column(0).to_numpy())))
            for a, b in bounded_slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(a, b - a), size, powers)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array([shorten(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 names=["set_id", "tokens"])
    return (texts.mapInArrow(make, "set_id long, tokens array<long>").dropDuplicates(["set_id"])
            .join(wanted, "set_id", "left_semi"))


def first_tokens(texts: DataFrame, wanted: DataFrame, size: int, percent: int) -> DataFrame:
    """The first ``tokens`` of the wanted sets in the common order, from rare to
    frequent: two similar sets share at least one of them."""
    counts = texts.sparkSession.sparkContext.broadcast(token_counts_sketch(texts, "text", size))

    def shorten(tokens: np.ndarray) -> np.ndarray:
        order = np.lexsort((tokens, counts.value[tokens >> np.uint64(64 - SKETCH_BITS)]))
        return tokens[order[:len(tokens) + 1 - -(-percent * len(tokens) // 100)]]
    return full_sets(texts, wanted, size, shorten)


def gather(so_far: DataFrame | None, more: DataFrame) -> DataFrame:
    """Both frames in one, in no more partitions than a shuffle has."""
    if so_far is None:
        return more
    return so_far.unionByName(more).coalesce(int(more.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def choose_pivots(members: DataFrame, per_list: int, short: int) -> DataFrame:
    """The first ``per_list`` members of each list, and all members of lists
    with at most ``short`` comparisons left.

    Only long lists are ranked, by a filter that lets Spark cut them in the
    tasks that hold their parts, before any shuffle."""
    # One order for all lists, so that lists of one group agree on their pivots.
    rank = F.row_number().over(Window.partitionBy("token").orderBy(F.xxhash64("set_id"), "set_id"))
    first = members.where(F.col("work") > short).withColumn("rank", rank).where(F.col("rank") <= per_list).drop("rank")
    return first.unionByName(members.where(F.col("work") <= short))


def ask_blocks(pivots: DataFrame, percent: int) -> DataFrame:
    """A row for each pivot and ``block`` of its list that may hold similar sets.

    A list has few blocks, all from ``first_block`` to ``last_block``, so a large
    set doesn't ask for every block that its size allows."""
    last = F.least("last_block", F.floor(F.col("n") * (100 - percent) / percent / POSITIONS_PER_BLOCK))
    return (pivots.withColumn("last_block", last).where("first_block <= last_block")
            .select("token", F.col("set_id").alias("src"), F.col("n").alias("n_src"), F.col("position").alias("at_src"),
                    F.col("class").alias("class_src"), F.col("side").alias("side_src"), F.explode(F.sequence("first_block", "last_block")).alias("block")))


def merged_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with their ``class``: the smallest id that links connect them with."""
    found = connected_components(links).toDF("set_id", "class")
    return cut(members.join(found, "set_id", "left").withColumn("class", F.coalesce("class", "set_id")))


def linked_classes(lists: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``class`` of every ``set_id`` in the index lists: the smallest id
    among the sets that links connect with it.

    Every round takes members of each list as pivots, compares them with all
    members of other classes, and removes them from the list: they are done.
    Lists within one class are done too.  Each round takes more pivots than the
    last; a list that needs at most SHORT_WORK further comparisons gets them at once."""
    pivots_per_list, short, checked, sets = 8, SHORT_WORK, None, None
    near = near_groups(lists, percent)
    near = cut(differences(full_sets(texts, near.select("set_id"), size).join(near, "set_id")))
    links = cut(group_links(near, percent))
    members = cut(lists.select("set_id").distinct().join(near.select("set_id", "group"), "set_id", "left"))
    classes = merged_classes(members, links)
    while True:
        # Members of one group were compared before; they stand on one side.
        now = lists.join(classes, "set_id").withColumn("side", F.coalesce("group", "class"))
        main = (now.groupBy("token", "side").agg(F.count("*").alias("count"), F.min("block").alias("first"), F.max("block").alias("last")).groupBy("token")
                .agg(F.max(F.struct("count", "side")).alias("main"), F.sum("count").alias("members"),
                     F.min("first").alias("first_block"), F.max("last").alias("last_block"))
                .where("members > main.count")
                .select("token", "first_block", "last_block", F.col("main.side").alias("main"),
                        (F.col("members") * (F.col("members") - F.col("main.count"))).alias("work")))
        now = cut(now.join(main, "token").select(*lists.columns, "class", "side", (F.col("side") != F.col("main")).alias("apart"), "work", "first_block", "last_block"))
        if now.isEmpty():
            return classes.select("set_id", "class")
        pivots = cut(choose_pivots(now.where("apart"), pivots_per_list, short))
        both = F.col("n_src") + F.col("n")
        room = F.least(F.col("n_src") - F.col("at_src"), F.col("n") - F.col("position"))
        pairs = (ask_blocks(pivots, percent).join(now.drop("first_block", "last_block"), ["token", "block"]).where("class != class_src and side != side_src")
                 .where((100 * F.least("n_src", "n") >= percent * F.greatest("n_src", "n")) & ((100 + percent) * room >= percent * both))
                 .select(F.least("src", "set_id").alias("src"), F.greatest("src", "set_id").alias("dst")).distinct())
        if checked is not None:
            pairs = pairs.join(checked, ["src", "dst"], "left_anti")
        pairs = cut(pairs)
        checked = gather(checked, pairs)
        # Whole sets are fetched only for members of a pair.
        ends = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
        if sets is not None:
            ends = ends.join(sets, "set_id", "left_anti")
        sets = gather(sets, cut(full_sets(texts, ends, size)))
        left = sets.select(F.col("set_id").alias("src"), F.col("tokens").alias("a"))
        right = sets.select(F.col("set_id").alias("dst"), F.col("tokens").alias("b"))
        common = F.size(F.array_intersect("a", "b"))
        new = cut(pairs.join(left, "src").join(right, "dst")
                  .where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("src", "dst"))
        if not new.isEmpty():
            links = gather(links, new)
            classes = merged_classes(members, links)
        lists = now.select(*lists.columns).join(pivots.select("token", "set_id"), ["token", "set_id"], "left_anti")
        pivots_per_list, short = pivots_per_list * 8, SHORT_WORK


def classify(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """One row per document: ``key``, ``text_key``, ``n_shingles`` and its
    ``class``, which is null for documents without words."""
    bound_batches(docs.sparkSession)
    source = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
                         F.col(f"`{text}`").cast("string").alias("text"))
    texts = source.select("text_key", "text")
    rows = cut(keyed_documents(source, "text", size).drop("text"))
    # The text with the smallest key stands for all texts with the same set.
    filled = rows.where("set_key is not null").groupBy("set_key")
    distinct = cut(filled.agg(F.min("text_key").alias("set_id"), F.first("n_shingles").alias("n"))
                   .join(likely_crowds(source.select("text"), size, percent), "set_key").select("set_id", "n", "crowd"))
    index = cut(first_tokens(texts, distinct.select("set_id"), size, percent).join(distinct, "set_id")
             .select("set_id", "n", "crowd", F.posexplode("tokens").alias("position", "token"))
             .withColumn("token", F.xxhash64("token", "crowd")).drop("crowd"))  # a list for each crowd
    shared = index.groupBy("token").count().where("count > 1").select("token")
    lists = cut(index.join(shared, "token").withColumn("block", F.floor(F.col("position") / POSITIONS_PER_BLOCK)))
    found = linked_classes(lists, texts, size, percent).toDF("class", "_class")
    rows = rows.select("key", "text_key", "n_shingles", "set_key").join(filled.agg(F.min("text_key").alias("class")), "set_key", "left")
    return rows.join(found, "class", "left").withColumn("class", F.coalesce("_class", "class")).drop("_class", "set_key")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the intersection of their sets of
    ``size``-word n-grams is at least ``percent`` hundredths of the union;
    ``component_id`` is the smallest key reachable by links.  Words are parted
    by white space, with A to Z lower-cased.  Null texts and texts without
    words have empty sets and are linked with nothing.  All rows stay, repeated
    rows and null keys included; other columns are ignored.
    """
    rows = classify(docs, key, text, size, percent)
    first = rows.where("class is not null").groupBy("class").agg(F.min("key").alias("component_id"))
    return (rows.join(first, "class", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")))


def keep_one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class of linked
    documents the one with the smallest key stays (a null key comes last), and
    every document without words."""
    chosen = (classify(docs, key, text, size, percent).where("class is not null").groupBy("class")
              .agg(F.min(F.struct(F.col("key").isNull(), "key", "text_key")).alias("one"))
              .select(F.col("one.key").alias("_key"), F.col("one.text_key").alias("_text_key")))
    has_words = F.coalesce(F.col(f"`{text}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (docs.where(has_words).withColumn("_text", F.xxhash64(F.col(f"`{text}`")))
            .join(chosen, (F.col("_text") == F.col("_text_key")) & F.col(f"`{key}`").eqNullSafe(F.col("_key")))
            .dropDuplicates(["_text"]).select(*[f"`{c}`" for c in docs.columns]))
    return kept.unionByName(docs.where(~has_words))


def similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word n-grams."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return similar_documents(docs, size=3, percent=90)
