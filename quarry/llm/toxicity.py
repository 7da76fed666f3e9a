"""Toxicity scores from a weighted lexicon matched in one pass per text.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits that stand for letters become plain letters, and everything else parts
words.  Lexicon terms are words and beginnings of words that labelled toxic
texts use far more often than clean ones.  An Aho-Corasick automaton finds
all of them in one scan; exception phrases cancel the terms inside them.  The
summed weights, normalised by length, give a logistic score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import balanced_sample, id_remainder
from quarry.llm.text_batches import append_text_columns, text_bytes
from quarry.operators.lineage import cut
from quarry.sources.tables import table_path

# Cyrillic and Greek letters, and the Latin letters they are mistaken for.
LOOK_ALIKES = str.maketrans("аеорсухіјѕкмтнвАЕОРСУХІЈЅКМТНВαοενικτυρΑΟΕΝΙΚΤΥΡ",
                            "aeopcyxijskmthbaeopcyxijskmthbaoevikturaoeniktyp")
# Digits and the letters they stand for.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish")
SHORTEST, LONGEST = 4, 10
SAMPLE_ROWS = 6000

_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 256)
for _digit, _letter in DIGITS.items():
    _FOLD[ord(_digit)] = ord(_letter)
_FOREIGN = re.compile("[Ͱ-ӿ]")


def fold(texts: pa.Array) -> list[str]:
    """Folded texts, with one space or more around every word."""
    raw, at = text_bytes(texts)
    data = _FOLD[raw]
    # Capital letters with accents are two bytes, C3 and 80 to 9E (97 is a sign).
    upper = np.flatnonzero((raw[1:] <= 0x9E) & (raw[1:] >= 0x80) & (raw[1:] != 0x97) & (raw[:-1] == 0xC3)) + 1
    data[upper] += 0x20
    whole = data.tobytes()
    out = [f" {whole[a:b].decode()} " for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return [t.translate(LOOK_ALIKES) if not t.isascii() and _FOREIGN.search(t) else t for t in out]


def word_starts(text: str) -> set[str]:
    """Distinct terms of a folded text: `` word `` and `` begin`` of words."""
    terms = set()
    for word in set(text.split()):
        terms.add(f" {word} ")
        terms.update(f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST + 1)))
    return terms


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    intercept: float = 0.0
    slope: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found


def evidence(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights outside exception phrases, over the root of the word count."""
    hits, excused = [], []
    for end, (size, weight) in automaton.iter(text):
        (hits if weight else excused).append((end - size + 1, end, weight))
    total = sum(w for a, b, w in hits if not any(c <= a and b <= d for c, d, _ in excused))
    return total / math.sqrt(10 + text.count(" ")) if total else 0.0


def choose_terms(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int, most: int) -> dict[str, float]:
    """Weights of the terms that toxic texts use more often than chance explains.

    ``counts`` holds term, toxic texts and clean texts with it.  A term's
    likelihood ratio must exceed what the luckiest of all terms would reach;
    of a beginning and the longer terms under it, only the best stays."""
    counts = list(counts)
    bar = 2 * math.log(max(2, len(counts))) + 6
    rated = []
    for term, t, c in counts:
        odds = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        n, gain = t + c, 0.0
        for k, share in ((t, toxic), (c, clean)):
            gain += 2 * k * math.log(k * (toxic + clean) / (n * share)) if k else 0.0
        if odds > 1 and gain > bar:
            rated.append((gain, len(term), term, odds))
    chosen: dict[str, float] = {}
    starts: set[str] = set()
    for _, _, term, odds in sorted(rated, key=lambda r: (-r[0], r[1], r[2])):
        word = term.rstrip(" ")
        if len(chosen) < most and word not in starts and not any(word[:n] in chosen for n in range(2, len(word) + 1)):
            chosen[term] = odds
            starts.update(word[:n] for n in range(2, len(word)))
    return chosen


def train_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
                  sample_rows: int = SAMPLE_ROWS, most_terms: int = 20_000,
                  exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn terms and score from about ``sample_rows`` whole labelled texts.

    Terms are counted in the tasks; the driver sees only those that at least
    three toxic texts of the sample hold.  Without both labels the lexicon is
    empty and every text scores the same."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    sample = balanced_sample(rows.where("text is not null and toxic in (0, 1)"), "toxic", "key", "text", sample_rows)
    counts = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Lexicon({}, exceptions, intercept=-2.0 if not counts.get(1) else 2.0)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(fold(batch.column(0)), batch.column(1).to_pylist()):
                found[label].update(word_starts(text))
        for label, counter in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array(counter, pa.string()), pa.array([label] * len(counter), pa.int32()),
                                              pa.array(counter.values(), pa.int64())], names=["term", "label", "n"])
    by_term = (sample.select("text", "toxic").mapInArrow(terms, "term string, label int, n long").groupBy("term")
               .agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(label = 0, n, 0)")).alias("clean")))
    rated = by_term.where(f"toxic >= 3 and toxic * {counts[0]} > clean * {counts[1]}").toPandas()
    lexicon = Lexicon(choose_terms(rated.itertuples(index=False, name=None), counts[1], counts[0], most_terms), exceptions)
    scored = weigh_texts(sample, lexicon, "text").select("toxic", "evidence").toPandas()
    lexicon.intercept, lexicon.slope = fit_logistic(scored["evidence"].to_numpy(), scored["toxic"].to_numpy())
    return lexicon


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.02, steps: int = 60) -> tuple[float, float]:
    """Intercept and slope by Newton steps; a small ridge keeps separable
    samples finite."""
    rows, b = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-rows @ b))
        slope = rows.T @ (y - p) - ridge * b
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2)
        b = b + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(b[0]), float(b[1])


def weigh_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Append ``evidence``, the length-normalised weight of toxic terms."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        automaton = shared.value.automaton()
        return lambda texts: [pa.array([evidence(t, automaton) if len(automaton) else 0.0 for t in fold(texts)], pa.float64())]
    return append_text_columns(docs, text, "evidence double", make)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is likelier toxic) and ``predicted``
    (1 from 0.5 on) to every document.

    A null or empty text scores as a text without any toxic term.  Other
    columns pass through, replaced where a name clashes."""
    score = 1 / (1 + F.exp(-(F.lit(lexicon.intercept) + F.lit(lexicon.slope) * F.col("evidence"))))
    return (weigh_texts(docs, lexicon, text).withColumn("score", score)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("evidence"))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    held_out = id_remainder("doc_id", 5) == 0
    # Rows are chosen by their labels alone, so only the texts of the sample are fetched.
    chosen = balanced_sample(labels.where(~held_out & F.col("toxic").isin(0, 1)), "toxic", "doc_id", "toxic", SAMPLE_ROWS)
    lexicon = train_lexicon(cut(docs.join(F.broadcast(chosen), "doc_id")))
    return score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")
