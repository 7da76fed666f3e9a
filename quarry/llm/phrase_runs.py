"""Finding phrases that are repeated back to back, and collapsing them.

A run is a stretch of consecutive words in which every word equals the one
``period`` words before it, at least ``least_repeats`` periods and
``least_words`` words long, and as long as its text allows.  Candidates come
from internal pattern matching:

* the words of a slice of texts get a suffix array by prefix doubling, which
  gives every dyadic block (2, 4, 8, ... words at a multiple of its size) the
  interval of suffixes that start with it;
* a wavelet tree over the suffix array finds the block's next occurrences in
  the window behind it.  A run of period q holds a block of 3/4 q to 3/2 q words and
  its copy q words on, so the distances are candidate periods;
* three or more occurrences in one window form an arithmetic progression, so
  the block itself is periodic.  Then the ends of the periodic stretches around
  the block and around its copies give the candidates.

Each candidate is then extended word by word as far as its period holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_batches import append_text_columns, text_bytes
from quarry.llm.words import BLANK_SEPARATED


def blank_separated_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the n + 1 numbers of each text's first word."""
    raw, at = text_bytes(texts)
    inside = BLANK_SEPARATED[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    return words, np.searchsorted(start, at)


class WaveletTree:
    """Numbers in a fixed order, asked for the next larger one within a range."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []  # per bit, from the highest: how many numbers before a place have it clear
        for bit in reversed(range(self.bits)):
            clear = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(clear)]).astype(np.int32))
            values = np.concatenate([values[clear], values[~clear]])

    def _descend(self, level: int, left: np.ndarray, right: np.ndarray, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = self.zeros[level]
        low = zeros[left], zeros[right]
        return tuple(np.where(up, zeros[-1] + place - z, z) for place, z in zip((left, right), low))

    def successor(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of places [left, right) that is ``least`` or more, else -1."""
        a, b, smaller = left, right, np.zeros(len(left), np.int64)
        for level in range(self.bits):
            up = (least >> (self.bits - 1 - level) & 1) == 1
            smaller += np.where(up, self.zeros[level][b] - self.zeros[level][a], 0)
            a, b = self._descend(level, a, b, up)
        found = (smaller < right - left) & (least >> self.bits == 0)
        a, b, rank, value = left[found], right[found], smaller[found], np.zeros(int(found.sum()), np.int64)
        for level in range(self.bits):
            below = self.zeros[level][b] - self.zeros[level][a]
            up = rank >= below
            rank = np.where(up, rank - below, rank)
            value = value << 1 | up
            a, b = self._descend(level, a, b, up)
        out = np.full(len(left), -1, np.int64)
        out[found] = value
        return out


def block_intervals(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the suffixes whose first two symbols occur again, and
    rows (start, size, left, right) of the dyadic blocks that occur again, with
    their intervals in it."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.ones(n, bool)
    new[1:] = symbols[order[1:]] != symbols[order[:-1]]
    rank = np.empty(n + 1, np.int64)  # the place of a suffix's group in the suffix array
    rank[order], rank[n] = np.flatnonzero(new)[np.cumsum(new) - 1], -1
    size, blocks, slots = 1, [], None
    places = np.arange(n)             # slots of the suffix array whose suffixes are not yet told apart
    while len(places):
        old, after = rank[order], rank[np.minimum(order + size, n)]
        by = np.lexsort((after, old))
        order, old, after = order[by], old[by], after[by]
        new = np.ones(len(order), bool)
        new[1:] = (old[1:] != old[:-1]) | (after[1:] != after[:-1])
        group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        count = np.diff(first, append=len(order))[group]
        rank[order] = places[first][group]
        size *= 2
        if slots is None:
            slots, full = places[count > 1], np.empty(n, np.int64)
        full[places] = order
        tied = count > 1
        block = tied & (order % size == 0)
        blocks.append(np.stack([order[block], np.full(block.sum(), size), places[first][group][block], count[block]]))
        order, places = order[tied], places[tied]
    start, size, left, count = np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), np.int64)
    if slots is None or not len(slots):
        return np.zeros(0, np.int64), np.zeros((4, 0), np.int64)
    left = np.searchsorted(slots, left)
    return full[slots], np.stack([start, size, left, left + count])


def extend(symbols: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretches around places ``at`` in which the period holds."""
    start, end = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    order = np.argsort(period, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(period[order])) + 1) if len(order) else []:
        q = int(period[same[0]])
        breaks = np.concatenate([[-1], np.flatnonzero(symbols[:-q] != symbols[q:]), [len(symbols) - q]])
        after = np.searchsorted(breaks, at[same])
        start[same], end[same] = breaks[after - 1] + 1, breaks[after] + q
    return start, end


def find_runs(symbols: np.ndarray, least_words: int = 6, least_repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period."""
    suffixes, (block, size, left, right) = block_intervals(symbols)
    tree = WaveletTree(suffixes)
    nearest, farthest = block + (2 * size + 1) // 3, block + (4 * size - 2) // 3
    hits = []
    for _ in range(3):
        found = tree.successor(left, right, nearest if not hits else hits[-1] + 1)
        keep = (found >= 0) & (found <= farthest)
        if hits:
            keep &= hits[-1] < len(symbols)
        else:  # most blocks have no second occurrence near by
            block, left, right, farthest, found = (x[keep] for x in (block, left, right, farthest, found))
            keep = np.ones(len(block), bool)
        hits.append(np.where(keep, found, len(symbols)))
    one, two, three = hits
    many, second = three < len(symbols), two < len(symbols)
    at = np.concatenate([block[~many], block[second & ~many]])
    period = np.concatenate([(one - block)[~many], (two - block)[second & ~many]])
    step = (two - one)[many]
    here, there = extend(symbols, block[many], step), extend(symbols, one[many], step)
    apart = here[0] != there[0]
    for own, other in zip(here, there):
        at = np.concatenate([at, block[many][apart]])
        period = np.concatenate([period, (other - own)[apart]])
    inside = (period > 0) & (at + period < len(symbols))
    at, period = at[inside], period[inside]
    holds = symbols[at] == symbols[at + period]
    at, period = np.unique(np.stack([at[holds], period[holds]]), axis=1)
    start, end = extend(symbols, at, period)
    runs = np.stack([start, end - start, period])[:, end - start >= np.maximum(least_words, least_repeats * period)]
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    # A multiple of a run's period gives the same stretch again.
    first = np.ones(runs.shape[1], bool)
    first[1:] = (np.diff(runs[0]) != 0) | (np.diff(runs[1]) != 0)
    runs = runs[:, first]
    return runs[:, np.lexsort((runs[2], runs[0]))].T


def collapse_repeats(docs: DataFrame, text: str = "text", least_words: int = 6) -> DataFrame:
    """Append ``runs`` and ``collapsed`` to every document.

    ``runs`` lists the phrases said four or more times in a row, as (start,
    length, period) in words, numbered from 0, by start, then period.
    ``collapsed`` is the text without their repetitions: the first period of
    each run stays, and the words left are joined by single spaces.  Words are
    separated by white space and compared exactly.  Null texts have no words;
    both columns are then empty, never null.  Repeated rows are treated alike,
    and other columns pass through unless they have the name of a new one.
    A text is searched whole, in one task that needs some 60 bytes of memory
    per byte of text beyond 500,000 bytes.
    """
    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            words, first = blank_separated_words(texts)
            codes = words.dictionary_encode()
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            # Words of different texts differ, so that no run crosses texts.
            symbols = owner * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
            start, length, period = find_runs(symbols, least_words).T
            gone = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, start + length, -1)
            kept = np.cumsum(gone[:-1]) == 0
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[first], words.filter(pa.array(kept)))
            text_of_run = np.searchsorted(first, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[text_of_run], length, period)],
                                              names=["start", "length", "period"])
            of_text = np.searchsorted(text_of_run, np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(of_text, runs),
                    pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())]
        return compute
    return append_text_columns(docs, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string", make)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one repeated most often, and
    digests of all runs and of the collapsed text.

    Of runs repeated equally often, the first and then the one with the
    shortest period counts.  Length over period is compared in doubles, which
    order all fractions rightly in texts of fewer than 2**26 words."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (collapse_repeats(docs.select("doc_id", "text")).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
                    (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
