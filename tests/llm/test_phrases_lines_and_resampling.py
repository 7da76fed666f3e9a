"""Phrase runs, shared lines and resampling against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import common_lines, phrase_runs, target_resampling

ODD_TEXTS = [None, "", " \n ", "a", "É İ Σς word2X a_b", "x" * 3000 + " q " + "y" * 65 + "Z", "日本 😂😂 b", "-- \x00", "a b"]
SHARED = "A line that many documents share"


def plain_runs(words: list) -> set[tuple[int, int, int]]:
    """All runs of four periods and six words or more, by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = "".join("=" if a == b else "." for a, b in zip(words, words[q:]))
        for run in re.finditer("=+", same):
            length = run.end() + q - run.start()
            if length >= max(6, 4 * q):
                found.setdefault((run.start(), length), q)
    return {(start, length, q) for (start, length), q in found.items()}


def test_runs_against_every_period():
    rng = np.random.default_rng(3)
    for case in range(3000):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
        if case % 3 == 1 and len(words):
            start, period = rng.integers(0, len(words)), rng.integers(1, len(words) // 4 + 2)
            places = np.arange(len(words))
            words = words[np.where(places < start, places, start + (places - start) % period)]
        elif case % 3 == 2:  # periodic phrases within a periodic phrase
            inner = np.tile(rng.integers(0, 2, rng.integers(1, 4)), rng.integers(3, 9))
            words = np.tile(np.concatenate([inner, rng.integers(0, 3, rng.integers(1, 3))]), 5)
        found = [tuple(r) for r in phrase_runs.find_runs(words.astype(np.int64)).tolist()]
        assert set(found) == plain_runs(words.tolist()) and len(found) == len(set(found)), words.tolist()
        assert [(r[0], r[2]) for r in found] == sorted((r[0], r[2]) for r in found)


def test_wavelet_tree_finds_the_next_number():
    rng = np.random.default_rng(4)
    values = rng.permutation(300)
    left = rng.integers(0, 300, 2000)
    right, least = np.minimum(300, left + rng.integers(0, 60, 2000)), rng.integers(0, 700, 2000)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(left, right, least)]
    assert phrase_runs.WaveletTree(values).successor(left, right, least).tolist() == want


def test_collapsed_texts_keep_one_phrase(spark):
    texts = [*ODD_TEXTS, "so so so so so so it goes", "buy now\t" * 4 + "end", "buy now " * 3, "a b a b a b a b a b a b a b a b"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, RUNS string")
    rows = phrase_runs.collapse_repeats(docs).collect()
    assert [r["collapsed"] for r in rows[-4:]] == ["so it goes", "buy now end", "buy now buy now buy now", "a b"]
    assert [[tuple(run) for run in r["runs"]] for r in rows[-4:]] == [[(0, 6, 1)], [(0, 8, 2)], [], [(0, 16, 2)]]
    assert [r["collapsed"] for r in rows[:4]] == ["", "", "", "a"] and len(rows) == len(texts)
    assert phrase_runs.collapse_repeats(docs.where("false")).count() == 0


def plain_kept(docs: list[tuple], enough: int) -> list[tuple]:
    def key(line):
        return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(common_lines.BLANKS))
    holders = defaultdict(list)
    for doc_id, text in docs:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        kept = [line for line in (text or "").split("\n") if len(key(line)) < 20 or len(holders[key(line)]) < enough
                or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, text, "\n".join(kept)))
    return out


def test_shared_lines_in_batches(spark):
    rng = np.random.default_rng(5)
    lines = [SHARED, f"\t{SHARED.upper()} ", *(f"some longer line of text, number {i}" for i in range(12)), "short", "", "É" * 20, "é" * 20]
    docs = [(int(i) if i else None, "\n".join(rng.choice(lines, rng.integers(0, 9)))) for i in rng.integers(0, 40, 70)]
    docs += [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(7, SHARED), (7, SHARED), (None, SHARED)]
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, KEPT string")
    runs = common_lines.LineRuns(spark, buckets=3)
    for part in range(5):  # whatever the order of batches
        runs.add(table.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(5)) == part))
    got = common_lines.drop_common_lines(table, runs).select("doc_id", "text", "kept").collect()
    runs.close()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, plain_kept(docs, 3)))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_shared_lines_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    runs = common_lines.LineRuns(spark, buckets=2)
    runs.add(empty)
    assert common_lines.drop_common_lines(empty, runs).count() == 0
    runs.close()


def test_features_are_hashed_as_whole_strings(monkeypatch):
    monkeypatch.setattr(target_resampling, "SPLIT_BYTES", 7)
    features = target_resampling.feature_hasher()
    buckets, owner, n_words = features(pa.array(ODD_TEXTS * 2))
    for i, text in enumerate(ODD_TEXTS * 2):
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower.encode())
        want = [zlib.crc32(b" ".join(words[j:j + size])) % 10_000 for size in (1, 2, 3) for j in range(len(words) - size + 1)]
        assert sorted(buckets[owner == i].tolist()) == sorted(want) and n_words[i] == len(words)


def test_documents_like_the_target_are_drawn(spark):
    like, unlike = "the tides rise at night and fall by day " * 4, "stocks and bonds fell sharply on the news today " * 4
    docs = spark.createDataFrame([(i if i else None, like if i % 10 == 0 else unlike, "own") for i in range(200)]
                                 + [(500, None, ""), (501, "the tides", "")], "doc_id long, text string, RANK string")
    target = spark.createDataFrame([(like,), (None,)], "text string")
    gains = target_resampling.bucket_gains(target_resampling.bucket_counts(docs), target_resampling.bucket_counts(target))
    weighed = target_resampling.weigh_documents(docs, gains)
    rows = target_resampling.draw_documents(weighed, percent=10).collect()
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert len(rows) == 202 and [r["rank"] for r in drawn] == list(range(1, 21))
    assert all(r["text"] == like for r in drawn)
    assert [r["score"] for r in drawn] == sorted((r["score"] for r in drawn), reverse=True)
    assert {r["doc_id"]: r["weight"] for r in rows}[500] == 0
    assert target_resampling.draw_documents(weighed.where("false")).count() == 0


def test_words_keep_characters_whose_bytes_look_blank():
    # Their UTF-8 bytes include 0x85 and 0xA0, which are blanks as characters of their own.
    n_words = target_resampling.feature_hasher()(pa.array(["voilà là", "Å Å… x", "\u00a0\u0085"]))[2]
    assert n_words.tolist() == [2, 3, 1]
