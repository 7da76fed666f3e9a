"""Token counts from a tokenizer compiled to finite-state transducers.

Two deterministic transducers replace the tokenizer.  The first reads classes
of characters and marks where words begin.  Its states at all positions come
from a parallel prefix scan: every character is a map from states to states,
and the maps of chunks are composed instead of stepped through.  The second
reads the symbols of a word; each of its transitions is annotated with the
number of tokens that the symbol adds (or takes back, when it completes a
longer token).  Its states are made when a text first needs them.

Built for BPE tokenizer files with word ends, lower case and dropped white
space.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import BASE, Powers, SpanHasher, mix, tell_long_apart
from quarry.llm.text_batches import append_text_columns
from quarry.sources.tables import table_path

# Character classes.  An apostrophe that opens 's 't 'm 'd, or 're 've 'll, has a class of its own.
SPACE, LETTER, DIGIT, OTHER, SHORT_SUFFIX, LONG_SUFFIX = range(6)
# States: a new word begins next; inside letters; inside other signs; one or two suffix letters left.
FREE, IN_LETTERS, IN_OTHERS, ONE_LEFT, TWO_LEFT = range(5)
# By state, for each class: the next state, and whether this character begins a word.
STEPS = {
    FREE: [(FREE, 0), (IN_LETTERS, 1), (FREE, 1), (IN_OTHERS, 1), (ONE_LEFT, 1), (TWO_LEFT, 1)],
    IN_LETTERS: [(FREE, 0), (IN_LETTERS, 0), (FREE, 1), (IN_OTHERS, 1), (ONE_LEFT, 1), (TWO_LEFT, 1)],
    IN_OTHERS: [(FREE, 0), (IN_LETTERS, 1), (FREE, 1), (IN_OTHERS, 0), (IN_OTHERS, 0), (IN_OTHERS, 0)],
    ONE_LEFT: [(FREE, 0)] * 6,
    TWO_LEFT: [(ONE_LEFT, 0)] * 6,
}
BEGINS = np.array([[begins for _, begins in STEPS[s]] for s in STEPS], bool)
REMEMBERED_WORDS, MOST_STATES = 500_000, 150_000
CHUNK = 64


@functools.cache
def state_maps() -> tuple[np.ndarray, np.ndarray]:
    """All maps that sequences of characters can make: the composition table
    (first map, then second) and each map's result from state FREE.  The first
    six maps are those of the classes, the seventh changes nothing."""
    maps = [tuple(STEPS[s][c][0] for s in STEPS) for c in range(6)]
    maps = [m if m not in maps[:i] else (*m, i) for i, m in enumerate(maps)] + [tuple(STEPS)]
    number = {m: i for i, m in enumerate(maps)}
    table: dict[tuple[int, int], int] = {}
    row = 0
    while row < len(maps):
        for a, b in [*((row, j) for j in range(row + 1)), *((i, row) for i in range(row))]:
            both = tuple(maps[b][maps[a][s]] for s in STEPS)
            if both not in number:
                number[both] = len(maps)
                maps.append(both)
            table[a, b] = number[both]
        row += 1
    compose = np.array([[table[a, b] for b in range(len(maps))] for a in range(len(maps))], np.uint8)
    return compose, np.array([m[FREE] for m in maps], np.uint8)


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """For every position the composition of all maps up to it: within chunks
    of CHUNK side by side, then over the chunks' own compositions."""
    compose, _ = state_maps()
    if len(maps) <= CHUNK:
        out = maps.copy()
        for i in range(1, len(maps)):
            out[i] = compose[out[i - 1], maps[i]]
        return out
    chunks = -(-len(maps) // CHUNK)
    grid = np.full(chunks * CHUNK, 6, np.uint8)
    grid[:len(maps)] = maps
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    flat, width = compose.ravel(), np.uint16(len(compose))
    for i in range(1, CHUNK):
        grid[i] = flat[grid[i - 1] * width + grid[i]]
    before = np.full(chunks, 6, np.uint8)
    before[1:] = compose_prefixes(grid[-1])[:-1]
    return flat[before * width + grid].T.ravel()[:len(maps)]


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and random 64-bit code of every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for c in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(c))[0]
        if category != "C":
            kinds[c] = {"L": LETTER, "N": DIGIT, "Z": SPACE}.get(category, OTHER)
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds, mix(np.arange(1, len(kinds) + 1, dtype=np.uint64) * np.uint64(BASE))


def word_starts(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words in an array of code points that ends with a space."""
    kinds = character_tables()[0][chars]
    quote = np.flatnonzero(chars[:-2] == ord("'"))
    one, two = chars[quote + 1], chars[quote + 2]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[quote[long]] = LONG_SUFFIX
    state = np.full(len(chars), FREE, np.uint8)
    state[1:] = state_maps()[1][compose_prefixes(kinds)][:-1]
    begins = BEGINS[state, kinds]
    edges = np.flatnonzero(begins | (kinds == SPACE))
    first = np.flatnonzero(begins[edges])
    return edges[first], edges[first + 1]


class _State:
    __slots__ = ("parent", "symbol", "token", "count", "next")

    def __init__(self, parent, symbol, token, count):
        self.parent, self.symbol, self.token, self.count, self.next = parent, symbol, token, count, {}


class WordTransducer:
    """Counts the tokens of a word symbol by symbol.

    A symbol is one letter: U+0000 to U+00FF for a byte inside a word, plus
    U+0100 for the byte that ends it.  A state knows the last token of what
    was read so far.  With a further symbol, the last token is the one stretch
    up to it that is in the vocabulary and that merging would leave apart from
    the last token before it; two neighbours decide this alone, so each pair
    is merged once and remembered.
    """

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in merges} | {chr(c) for c in range(0x200)}
        self.longest = max(map(len, self.tokens))
        self.apart: dict[tuple[str, str], bool] = {}
        self.restart()

    def restart(self) -> None:
        self.start, self.states = _State(None, "", "", 0), 0

    def merge(self, symbols: str) -> list[str]:
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            known = self.apart[left, right] = self.merge(left + right) == [left, right]
        return known

    def step(self, state: _State, symbol: str) -> _State:
        before, token = state, symbol
        while not (token in self.tokens and (not before.token or self.stay_apart(before.token, token))):
            token, before = before.symbol + token, before.parent
        made = state.next[symbol] = _State(state, symbol, token, before.count + 1)
        self.states += 1
        return made

    def count(self, word: bytes) -> int:
        if self.states > MOST_STATES:
            self.restart()
        state = self.start
        for symbol in word[:-1].decode("latin-1") + chr(0x100 + word[-1]):
            state = state.next.get(symbol) or self.step(state, symbol)
        return state.count


def byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizer files write for bytes: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Token counts of whole texts for one tokenizer file."""

    def __init__(self, file: str) -> None:
        told = json.loads(file)
        end, letters = told["model"]["end_of_word_suffix"], byte_letters()

        def symbols(piece: str) -> str:
            body, ends = (piece[:-len(end)], True) if piece.endswith(end) else (piece, False)
            codes = [letters[c] for c in body]
            return "".join(map(chr, [*codes[:-1], codes[-1] + 0x100 * ends]))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]]
        self.words = WordTransducer([(symbols(a), symbols(b)) for a, b in pairs])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in told["added_tokens"]) or r"(?!)")
        self.known: dict[int, int] = {}
        self.powers = Powers()

    def normal(self, text: str) -> str:
        """Composed and lower-cased letter by letter, with a space at the end."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower() + " "

    def count(self, texts: list[str]) -> np.ndarray:
        extra = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if "<" in text:
                texts[i], extra[i] = self.special.subn("\n", text)
        texts = [self.normal(t) for t in texts]
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        start, end = word_starts(chars)
        hashes = tell_long_apart(SpanHasher(character_tables()[1][chars], self.powers).spans(start, end), chars, start, end)
        which, distinct = pd.factorize(hashes)
        example = np.zeros(len(distinct), np.int64)
        example[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        counts = np.fromiter((self.known.get(h, 0) for h in distinct.tolist()), np.int64, len(distinct))
        for i in np.flatnonzero(counts == 0).tolist():
            word = chars[start[example[i]]:end[example[i]]].tobytes().decode("utf-32-le")
            counts[i] = self.known[int(distinct[i])] = self.words.count(word.encode())
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        at = np.searchsorted(start, np.cumsum([0, *map(len, texts)]))
        return sums[at[1:]] - sums[at[:-1]] + extra


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Append ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) for every whole text, without begin or end tokens.

    Special-token strings inside a text count as one token each.  A null text
    is empty and has no tokens.  Words are told apart by 64-bit hashes.  Other
    columns pass through, replaced where a name clashes.
    """
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a fixed file of a few MB

    def make():
        counter = _counter(shared.value)
        return lambda texts: [pa.array(counter.count(texts.fill_null("").to_pylist()), pa.int64())]
    counted = append_text_columns(docs, text, "n_tokens long", make)
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long"),
                                "over_limit": F.col("n_tokens") > limit})


@functools.lru_cache(maxsize=1)
def _counter(file: str) -> TokenCounter:
    """One counter per Python worker: later tasks start with its words and states."""
    return TokenCounter(file)


def token_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
