"""Drawing documents that resemble a target corpus.

Every text is a bag of features, its runs of one to three words, hashed into
buckets.  A bucket's gain is the logarithm of how much more common it is in the
target than in the documents; a document's weight is the sum of its features'
gains.  Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to their importance.

Words come from an untrained ``tokenizers`` pre-tokeniser, which returns their
offsets.  It sees every text as letters and blanks only, so it needs no regular
expression.  Windows of offsets name the features, whose CRC-32 is continued
word by word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from quarry.llm.text_batches import append_text_columns, bounded_slices, text_bytes
from quarry.llm.words import ALPHANUMERIC, LOWER
from quarry.operators.ranking import with_positions
from quarry.sources.tables import table_path

BUCKETS = 10_000
BLANK = np.uint32(0x20)
SPLIT_BYTES = 4000
LONGEST = 3
# What the pre-tokeniser sees: one letter for each byte of a word, else a blank.
OUTLINE = np.where(ALPHANUMERIC, ord("x"), ord(" ")).astype(np.uint8)
# Longer words are hashed one by one instead of byte by byte for all words at once.
SHORT = 64
# How a byte changes a CRC-32 register of zero.
BYTE_STEP = ~np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) for b in range(256)], np.uint32)


def continue_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 values after reading bytes ``start`` to ``end`` as well."""
    state, size, step = ~crc, end - start, 0
    unread = np.flatnonzero((size > 0) & (size <= SHORT))
    while len(unread):
        old = state[unread]
        state[unread] = BYTE_STEP[(old ^ data[start[unread] + step]) & 0xFF] ^ old >> np.uint32(8)
        step += 1
        unread = unread[size[unread] > step]
    crc = ~state
    for i in np.flatnonzero(size > SHORT):
        crc[i] = zlib.crc32(data[start[i]:end[i]], int(crc[i]))
    return crc


def feature_hasher() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function from texts to the buckets of all their features, the number of
    the text that each belongs to, and every text's number of words."""
    splitter = pre_tokenizers.WhitespaceSplit()

    def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raw, at = text_bytes(texts)
        # Line ends part the texts.
        data, at = np.insert(LOWER[raw], at[1:-1], 10), at + np.arange(len(at))
        # The pre-tokeniser is fastest on short pieces; they end between words.
        outline = OUTLINE[data]
        gaps = np.flatnonzero(outline == ord(" "))
        cuts = np.unique(np.append(gaps, len(data))[np.searchsorted(gaps, np.arange(SPLIT_BYTES, len(data), SPLIT_BYTES))])
        spans = []
        for a, b in zip([0, *cuts], [*cuts, len(data)]):
            # One character per byte, so that offsets are places in the data.
            found = splitter.pre_tokenize_str(outline[a:b].tobytes().decode("ascii"))
            spans.append(a + np.fromiter(chain.from_iterable(map(itemgetter(1), found)), np.int64, 2 * len(found)))
        start, end = np.concatenate(spans).reshape(-1, 2).T
        text = np.searchsorted(at, start, side="right") - 1
        crc, buckets, owners = np.zeros(len(start), np.uint32), [], []
        for size in range(min(LONGEST, len(start))):
            if size:
                old = ~crc[:-1]
                crc = ~(BYTE_STEP[(old ^ BLANK) & 0xFF] ^ old >> np.uint32(8))
            crc = continue_crc(crc, data, start[size:], end[size:])
            inside = text[:len(crc)] == text[size:]
            buckets.append(crc[inside] % BUCKETS)
            owners.append(text[:len(crc)][inside])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *buckets]).astype(np.int64), np.concatenate([none, *owners]), np.bincount(text, minlength=len(texts))
    return features


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket.  Tasks send one
    histogram each, and BUCKETS sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = feature_hasher(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in bounded_slices(batch.column(0)):
                total += np.bincount(features(batch.column(0).slice(a, b - a))[0], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])
    rows = (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over its
    share in the documents, rounded down; each bucket counts once more than found."""
    own_all, target_all = int(own.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (own_all + BUCKETS) / ((s + 1) * (target_all + BUCKETS))))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Append ``n_words``, ``n_features`` and ``weight``, the sum of the gains of
    all features of the text, repeated ones included.  Null and empty texts
    weigh 0.  Other columns pass through unless they have the name of a new one."""
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def make():
        features = feature_hasher()

        def compute(texts: pa.Array) -> list[pa.Array]:
            buckets, owner, n_words = features(texts)
            weight = np.zeros(len(texts), np.int64)
            np.add.at(weight, owner, known.value[buckets])
            return [pa.array(c) for c in (n_words, np.bincount(owner, minlength=len(texts)), weight)]
        return compute
    return append_text_columns(docs, text, "n_words long, n_features long, weight long", make)


def gumbel_noise(key: str, seed: int) -> Column:
    """Noise of -ln(-ln(u)) in thousandths, with u drawn from a digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(u)))


def draw_documents(weighed: DataFrame, key: str = "doc_id", percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Append ``score``, the weight plus noise, and ``rank`` to weighed documents.

    The ``percent`` % (rounded down) with the highest scores among documents of
    ``least_words`` words or more are drawn and ranked from 1; ties go to the
    smaller ``key``, nulls first.  All other documents stay, with a null rank.
    Rows with equal keys get equal noise.  All columns are sorted along, so
    leave texts out and join them to the drawn keys."""
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(key, seed))
    fits = F.col("n_words") >= least_words
    # Documents that are too short come after all others.
    placed = with_positions(scored, [fits.desc(), F.col("score").desc(), F.col(key).asc()], "rank")
    drawn = placed.agg(F.floor(F.count_if(fits) * percent / 100).alias("_drawn"))
    return (placed.crossJoin(F.broadcast(drawn))
            .withColumn("rank", F.when(fits & (F.col("rank") <= F.col("_drawn")), F.col("rank"))).drop("_drawn"))


def resampling_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their weight towards the benchmark and, if drawn, their rank."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    target = spark.read.parquet(table_path(root, "benchmark"))
    weighed = weigh_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    return draw_documents(weighed.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
