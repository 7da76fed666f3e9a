"""A blocked Bloom filter of 64-bit keys, built by Spark and probed in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import mix

# A block is eight 64-bit words, and a key sets one bit in each of them.
BLOCK_WORDS = 8
BITS_PER_KEY, MOST_BITS = 32, 1 << 27


def _slots(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and bit masks of each key hash, one row per word of its block."""
    keys = mix(keys.astype(np.uint64))
    words = np.arange(BLOCK_WORDS, dtype=np.uint64)[:, None]
    block = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    bits = mix(keys + (words + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)
    return block * np.uint64(BLOCK_WORDS) + words, np.uint64(1) << bits


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter of all longs in the only column of ``keys``: tasks turn keys
    into words, Spark combines the words, and at most MOST_BITS bits reach the
    driver, however many keys there are."""
    blocks = max(1, min(MOST_BITS, BITS_PER_KEY * keys.count()) // (64 * BLOCK_WORDS))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, mask = _slots(batch.column(0).to_numpy(zero_copy_only=False), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(word.ravel().astype(np.int64)),
                                              pa.array(mask.ravel().view(np.int64))], names=["word", "mask"])
    rows = (keys.mapInArrow(words, "word long, mask long")
            .groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow())
    out = np.zeros(blocks * BLOCK_WORDS, np.uint64)
    out[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return out


def may_contain(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are certainly not in the filter."""
    words, masks = _slots(keys, len(filled) // BLOCK_WORDS)
    return ((filled[words] & masks) == masks).all(axis=0)
