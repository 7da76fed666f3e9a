"""Language identification from averaged subword embeddings.

Each three-byte and four-byte stretch of the letters of a text (lower-cased,
words apart by one space) is a subword, hashed to one of ``BUCKETS`` small
embeddings.  The mean embedding of a text goes into a linear softmax.  Both
are trained by stochastic gradient descent on a bounded sample of labelled
texts; part of the sample sets the temperature that makes the probabilities
honest, so texts can be rejected by how likely the answer is wrong.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import balanced_sample, id_remainder
from quarry.llm.text_batches import append_text_columns, text_bytes
from quarry.sources.tables import table_path

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"

_ALL = np.arange(256)
_LETTERS = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL)
_LETTERS = np.where((_LETTERS >= 0x80) | ((_LETTERS >= 0x61) & (_LETTERS <= 0x7A)), _LETTERS, 0x20).astype(np.uint8)
_ANY_LETTER = regex.compile(r"\p{L}")


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword, and the offsets of each text in that list.

    Every text adds two subwords per letter or space that is left of it; a
    space ends each text, so subwords never mix two texts' words."""
    raw, at = text_bytes(texts)
    data = np.append(_LETTERS[raw], np.uint8(0x20))
    blank = data == 0x20
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    kept = np.concatenate([[0], np.cumsum(keep[:-1])])[at]
    data = np.concatenate([data[:-1][keep[:-1]], np.full(3, 0x20, np.uint8)]).astype(np.uint32)
    three = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16
    four = three | data[3:] << 24
    shift = np.uint32(32 - BUCKET_BITS)
    out = np.empty((len(three), 2), np.uint16)
    out[:, 0] = three * np.uint32(0x9E3779B1) >> shift
    out[:, 1] = (four ^ four >> np.uint32(15)) * np.uint32(0x85EBCA77) >> shift
    return out.ravel(), 2 * kept


def has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and _ANY_LETTER.search(t) is not None for t in texts.to_pylist()], bool)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # one row per language: its logit from each bucket's embedding
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its probability, per text."""
        buckets, at = subwords(texts)
        n = np.maximum(np.diff(at), 1)
        total = np.empty((len(self.languages), len(texts)))
        for k, row in enumerate(self.logits):
            sums = np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])
            total[k] = (sums[at[1:]] - sums[at[:-1]]) / n
        p = softmax(total.T / self.temperature)
        return p.argmax(axis=1), p.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def bucket_shares(docs: DataFrame, text: str) -> DataFrame:
    """Append ``shares`` (binary, half precision): how the text's subwords
    spread over the buckets."""
    def shares(texts: pa.Array) -> list[pa.Array]:
        buckets, at = subwords(texts)
        rows = [np.bincount(buckets[a:b], minlength=BUCKETS) / max(1, b - a) for a, b in zip(at[:-1], at[1:])]
        return [pa.array([(BUCKETS * r).astype(np.float16).tobytes() for r in rows], pa.binary())]
    return append_text_columns(docs, text, "shares binary", lambda: shares)


def fit(x: np.ndarray, y: np.ndarray, languages: list[str], size: int = 16, steps: int = 3000,
        rate: float = 5.0, batch: int = 32, seed: int = 7) -> LanguageModel:
    """Train embeddings and softmax on bucket shares ``x`` and labels ``y``;
    every fifth row is held back to set the temperature."""
    chance = np.random.default_rng(seed)
    embed = chance.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weigh = chance.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    held = np.arange(len(y)) % 5 == 4
    train = np.flatnonzero(~held)
    for done in range(steps):
        step = rate * (1 - done / steps)
        rows = chance.choice(train, batch)
        mean = x[rows] @ embed
        error = softmax(mean @ weigh)
        error[np.arange(batch), y[rows]] -= 1
        error /= batch
        back = x[rows].T @ (error @ weigh.T)
        weigh -= step * mean.T @ error
        embed -= step * back
    logits = (embed @ weigh).astype(np.float32)
    rows = np.flatnonzero(held) if held.any() else train
    scores = x[rows] @ logits
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(rows)), y[rows]] + 1e-12).mean()
    return LanguageModel(languages, np.ascontiguousarray(logits.T), min(np.geomspace(0.05, 20, 40), key=loss))


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", sample_rows: int = 4000) -> LanguageModel | None:
    """Fit on about ``sample_rows`` whole texts, shared evenly by language.

    Rows without language or text teach nothing; None if no row is left."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = bucket_shares(balanced_sample(rows.where("text is not null"), "lang", "key", "text", sample_rows), "text")
    sample = sample.select("key", "lang", "shares").toPandas().sort_values(["key", "lang", "shares"], ignore_index=True)
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    x = np.frombuffer(b"".join(sample["shares"]), np.float16).reshape(len(sample), BUCKETS) / np.float32(BUCKETS)
    return fit(x.astype(np.float32), sample["lang"].map(languages.index).to_numpy(), languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                       accept: float = 0.5) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``lang_accepted`` to every document.

    ``lang_pred`` is the likeliest language and ``score`` its calibrated
    probability.  A null text, one without letters, and every text under a
    missing model get ``und`` and 0.  ``lang_accepted`` is false for these and
    wherever the score is below ``accept``.  Other columns pass through,
    replaced where a name clashes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def predict(texts: pa.Array) -> list[pa.Array]:
            known = has_letter(texts) if model else np.zeros(len(texts), bool)
            best, score = model.predict(texts) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
            score = np.where(known, score, 0.0)
            names = [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
            return [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(known & (score >= accept))]
        return predict
    return append_text_columns(docs, text, "lang_pred string, score double, lang_accepted boolean", make)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document; a third of the ids is never learned from."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    model = train_language_model(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
