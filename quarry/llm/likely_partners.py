"""Which sets may have a similar set at all, found from shared slices.

The hashed tokens are dealt to as many slices as two similar sets can have
differences, plus one, so at least one slice holds the same tokens in both, and
usually over a third of them do.  Each set gives the hashes of some slices, and
sets with a slice in common go into one crowd.  Texts that share no more than
a passage, or frequent n-grams, rarely have a whole slice in common.

A crowd is no answer: it only says which sets are worth comparing.  So many
slices are given that two similar sets share none with a probability of at
most LOST, about that of two texts with the same 64-bit hash in a large corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import BASE, mix
from quarry.operators.graph import connected_components
from quarry.operators.lineage import cut

LOST = 1e-12


@lru_cache(maxsize=None)
def size_ranges(size: int, percent: int) -> list[tuple[int, int, int, int]]:
    """For each range of sizes that the larger of two linked sets can have, if
    one of them has ``size`` tokens: the first size of the range, the number of
    slices tokens are dealt to, how many slices a set gives, and how many
    tokens a slice must hold to count."""
    found, start = [], 1
    while percent * start <= 100 * size:
        end = start * 3 // 2 + 1
        apart = 2 * (end - 1) * (100 - percent) // (100 + percent)
        if size < end and apart:
            common = percent * start / 100 / (apart + 1)  # tokens of a slice, at least
            least = 2 if common >= 3 else 1
            good = math.exp(-1) * (1 - math.exp(-common) * (1 + common if least == 2 else 1))
            found.append((start, apart + 1, math.ceil(math.log(LOST) / math.log(1 - good)), least))
        start = end
    return found


def slice_hashes(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the slices that a set of hashed ``tokens`` gives."""
    found = []
    for start, slices, given, least in size_ranges(len(tokens), percent):
        # Few slices are dealt several times, each time in another way.
        times = np.arange(-(-given // slices), dtype=np.uint64)[:, None]
        dealt = mix(tokens[None, :] + times * np.uint64(BASE)) if len(times) > 1 else tokens[None, :]
        at = ((dealt >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)) + times * np.uint64(slices)
        inside = at < given
        at = at[inside].astype(np.int64)
        total = np.zeros(given, np.uint64)
        np.add.at(total, at, mix(dealt[inside] + np.uint64(start)))
        enough = np.flatnonzero(np.bincount(at, minlength=given) >= least)
        found.append(mix(total[enough] + mix(enough.astype(np.uint64) + np.uint64(start << 32))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def fewer_links(pairs: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that connect the same sets as ``pairs`` of a
    ``set_key`` and a smaller one, ``least``.

    Near copies share slices with many sets, but mostly with the same ones.  So
    each is linked with the smallest of its partners only, and that one with the
    others: about one link for each set instead of one for each partner."""
    first = F.min("least").over(Window.partitionBy("set_key"))
    return (pairs.distinct().withColumn("src", first)
            .select("src", F.explode(F.array("set_key", "least")).alias("dst")).where("src != dst").distinct())


def crowds(texts: DataFrame, percent: int, keyed_sets: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """``set_key`` and ``crowd`` of every set that may have a similar one.

    ``keyed_sets`` turns an Arrow array of the only column of ``texts`` into
    sets with their keys.  Sets of one Arrow batch with a slice in common are
    linked there, and one of them speaks for all, so that a slice that very
    many sets share stays small when slices meet."""
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {key: slice_hashes(tokens, percent) for key, tokens in keyed_sets(batch.column(0))}
            keys = np.sort(np.fromiter(sets, np.int64, len(sets)))
            if not len(keys):
                continue
            hashes = np.concatenate([sets[k] for k in keys.tolist()])
            owner = np.repeat(keys, [len(sets[k]) for k in keys.tolist()])
            one, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            pairs = np.stack([owner[first[which]], owner], 1)
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            # A link made here travels as a slice that only its two ends have.
            made = mix(mix(pairs[:, 0].astype(np.uint64)) ^ pairs[:, 1].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([one, made, made]).view(np.int64)),
                 pa.array(np.concatenate([owner[first], pairs[:, 0], pairs[:, 1]]))], names=["slice", "set_key"])
    least = F.min("set_key").over(Window.partitionBy("slice"))
    pairs = (texts.mapInArrow(give, "slice long, set_key long").withColumn("least", least)
             .where("set_key != least").select("set_key", "least"))
    return connected_components(cut(fewer_links(pairs))).toDF("set_key", "crowd")
