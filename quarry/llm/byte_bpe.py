"""Byte-level BPE encoding and decoding with a model built from a rank file.

The vocabulary (byte strings by rank) is written out as a sentencepiece BPE
model: every byte is mapped to one letter, every piece is scored by its
negative rank, and texts are not normalised.  Merging the best-scored pair is
then merging the pair of lowest rank.  Texts are cut by the vocabulary's
split pattern; each distinct part is encoded once per task and remembered.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_batches import append_text_columns
from quarry.sources.tables import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters U+0100 to U+01FF stand for the bytes 0 to 255.
BYTE_LETTERS = {b: chr(0x100 + b) for b in range(256)}
NORMAL, UNKNOWN, BPE = 1, 2, 2
REMEMBERED = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a byte string."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised model whose piece ``rank + 1`` is the token of that rank;
    piece 0 is the unknown piece that the format asks for."""
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN)]
    for rank, token in enumerate(vocabulary):
        letters = token.decode("latin-1").translate(BYTE_LETTERS).encode()
        pieces.append(_field(1, letters) + _field(2, float(-rank)) + _field(3, NORMAL))
    trainer = _field(3, BPE) + _field(4, len(pieces))
    # Fields 3, 4 and 5: no space in front, all white space kept, none replaced.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBPE:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: list[bytes], model: bytes, pattern: str) -> None:
        self.vocabulary = vocabulary
        self.whole = {token: i for i, token in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: set[str]) -> None:
        rest = []
        for part in parts:
            token = self.whole.get(part.encode())
            if token is None:
                rest.append(part)
            else:
                self.known[part] = struct.pack("<I", token)
        letters = [part.encode().decode("latin-1").translate(BYTE_LETTERS) for part in rest]
        for part, ids in zip(rest, self.model.encode(letters, num_threads=1) if rest else []):
            self.known[part] = (np.array(ids, "<u4") - np.uint32(1)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:  # only here: all parts of these texts must stay known
            self.known.clear()
        if new := set().union(*cut) - self.known.keys():
            self._learn(new)
        known = self.known.__getitem__
        return [b"".join(map(known, parts)) for parts in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _append(docs: DataFrame, text: str, path: str, pattern: str, schema: str, columns) -> DataFrame:
    vocabulary = read_ranks(path)  # a fixed file of a few MB at most
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, sentencepiece_model(vocabulary)))

    def make():
        coder = ByteBPE(*shared.value, pattern)
        return lambda texts: columns(coder, coder.encode(texts.fill_null("").to_pylist()))
    return append_text_columns(docs, text, schema, make)


def encode_texts(docs: DataFrame, path: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Append ``token_ids`` (array of int), the tokens of every whole text.

    Special-token strings inside texts are ordinary text.  A null or empty
    text has no tokens.  Other columns pass through, and a column named
    ``token_ids`` is replaced.
    """
    return _append(docs, text, path, pattern, "token_ids array<int>", lambda coder, coded: [_ids(coded)])


def _ids(coded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, coded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4"), pa.int32()))


def encode_and_decode(docs: DataFrame, path: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``encode_texts`` and ``decode_texts`` in one pass: append ``token_ids``
    and ``decoded``.  Each task then needs one Python worker, not two."""
    return _append(docs, text, path, pattern, "token_ids array<int>, decoded binary",
                   lambda coder, coded: [_ids(coded), pa.array(map(coder.decode, coded), pa.binary())])


def decode_texts(coded: DataFrame, path: str, ids: str = "token_ids") -> DataFrame:
    """Append ``decoded`` (binary), the bytes that the ids stand for; null ids
    give null.  Bytes, since a run of tokens may end inside a character."""
    shared = coded.sparkSession.sparkContext.broadcast(read_ranks(path))

    def make():
        table = shared.value
        return lambda _, ids: [pa.array([None if x is None else b"".join(map(table.__getitem__, x))
                                         for x in ids.to_pylist()], pa.binary())]
    return append_text_columns(coded.withColumn("_none", F.lit("")), "_none", "decoded binary",
                               make, also=(ids,)).drop("_none")


def round_trip_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: token count, and digests of the ids and of the bytes they
    decode to.  Encoding and decoding share one pass, so ids never leave it."""
    import hashlib

    def columns(coder: ByteBPE, coded: list[bytes]) -> list[pa.Array]:
        digest = lambda x: hashlib.sha256(x).hexdigest()
        return [pa.array([len(x) // 4 for x in coded], pa.int64()), pa.array(map(digest, coded), pa.string()),
                pa.array((digest(coder.decode(x)) for x in coded), pa.string())]
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return _append(docs, "text", path, PATTERN, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                   columns).drop("text")
