"""Nearest neighbours by cosine from a forest of sorted hash strings.

Every block of vectors has a forest of its own: per tree, a sorted array of
long hash strings whose bits tell the side of random planes.  A query
descends to the longest prefixes it shares with any strings.  From there it
ascends in all trees together, scoring whatever shares the shorter prefix each
time that this about doubles.  It stops once a vector as near as its k-th best id so far
would have been met in some tree with probability ``certainty``; clustered
vectors stop early, scattered ones ascend far.  Blocks answer independently
and Spark merges their answers, so vectors are never shuffled by content and
a crowd of equal vectors stays spread out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

BITS = 24
BLOCK_ROWS = 8192
FIRST_SCORED, GROWTH = 32, 1.8
CLOSE = 1e-9  # scores this near are told apart by the exact measure only


class HashForest:
    """The sorted hash strings of one block of unit vectors, in ascending order of their ids."""

    def __init__(self, units: np.ndarray, ids: np.ndarray, trees: int, seed: int = 11) -> None:
        self.units, self.ids, self.trees = units, ids, trees
        self.first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])  # row of each id
        self.planes = np.random.default_rng(seed).normal(size=(units.shape[1], trees * BITS))
        codes = self.codes(units)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, units: np.ndarray) -> np.ndarray:
        """One integer of BITS bits per tree (rows) and vector (columns)."""
        sides = (units @ self.planes > 0).reshape(len(units), self.trees, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1))).T

    def search(self, queries: np.ndarray, own: np.ndarray, k: int,
               certainty: float) -> Iterator[tuple[int, np.ndarray]]:
        """For each query the rows that score no less than the k-th best id
        found, ties and near ties included.  An id scores as its nearest
        vector; ``own`` is the query's id, never an answer."""
        codes = self.codes(queries)
        scores = np.full((len(queries), len(self.units)), -np.inf)  # of the rows met so far
        going, scored = np.arange(len(queries)), np.full(len(queries), FIRST_SCORED / GROWTH)
        for depth in range(BITS, -1, -1):
            prefix = codes[:, going] >> BITS - depth
            low = [np.searchsorted(s, p << BITS - depth) for s, p in zip(self.sorted, prefix)]
            high = [np.searchsorted(s, p + 1 << BITS - depth) for s, p in zip(self.sorted, prefix)]
            sharing = sum(b - a for a, b in zip(low, high))
            ripe = (sharing >= GROWTH * scored[going]) | (depth == 0)
            left = going[~ripe].tolist()
            scored[going[ripe]] = sharing[ripe]
            for i, q in zip(np.flatnonzero(ripe).tolist(), going[ripe].tolist()):
                met = np.zeros(len(self.units), bool)
                for order, a, b in zip(self.order, low, high):
                    met[order[a[i]:b[i]]] = True
                new = np.flatnonzero(met & (self.ids != own[q]) & (scores[q] == -np.inf))
                scores[q, new] = self.units[new] @ queries[q]
                best = np.maximum.reduceat(scores[q], self.first)
                found = best[best > -np.inf]
                worst = np.partition(found, -k)[-k] if len(found) >= k else -1.0
                side = 1 - np.arccos(np.clip(worst, -1, 1)) / np.pi
                if depth == 0 or len(found) >= k and 1 - (1 - side ** depth) ** self.trees >= certainty:
                    yield q, np.flatnonzero(scores[q] >= worst - CLOSE)
                else:
                    left.append(q)
            going = np.array(left, int)
            if not left:
                return


def vector_blocks(rows: DataFrame) -> DataFrame:
    """Pack rows of (id, vector) into blocks: size of the vectors, their ids
    and their components, up to BLOCK_ROWS vectors each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = map(np.concatenate, zip(*held.pop(size)))
            return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])],
                                              names=["size", "ids", "vectors"])
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            sizes, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                mine = np.flatnonzero(sizes == size)
                for part in np.array_split(mine, -(-len(mine) // BLOCK_ROWS)):
                    held.setdefault(size, []).append((ids[part], flat[starts[part][:, None] + np.arange(size)]))
                    if sum(len(i) for i, _ in held[size]) >= BLOCK_ROWS:
                        yield block(size)
        for size in list(held):
            yield block(size)
    return rows.mapInArrow(pack, "size long, ids binary, vectors binary")


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Distinct (id, vector) rows as doubles, without those that have no cosine."""
    values = F.col(f"`{vector}`").cast("array<double>")
    rows = table.select(F.col(f"`{key}`").cast("long").alias("id"), values.alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0)).distinct()


def nearest_neighbours(queries: DataFrame, table: DataFrame, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", trees: int = 16, certainty: float = 0.95) -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (cosine in double precision).

    Equal scores are ranked by id.  A row is never its own neighbour.  Rows
    without id, and vectors that are null, empty, zero or hold null or
    non-finite components, take no part; vectors of different length are never
    compared.  Repeated rows count once; an id with several vectors is found
    by its nearest.  With fewer than ``k`` candidates a query gets them all.
    """
    asked = vector_blocks(usable_vectors(queries, key, vector)).toDF("asked_size", "asked_ids", "asked_vectors")
    stored = vector_blocks(usable_vectors(table, key, vector))

    def unpack(size: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.frombuffer(vectors, np.float64).reshape(-1, size)
        x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
        return np.frombuffer(ids, np.int64), x, np.sqrt((x * x).sum(axis=1))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, forest = None, None
        for batch in batches:
            for size, ids, vectors, _, asked_ids, asked_vectors in zip(*(c for c in batch.columns)):
                ids, vectors = ids.as_py(), vectors.as_py()
                if last != (ids, vectors):
                    own, x, norms = unpack(size.as_py(), ids, vectors)
                    order = np.argsort(own, kind="stable")
                    own, x, norms = own[order], x[order], norms[order]
                    last, forest = (ids, vectors), HashForest(x / norms[:, None], own, trees)
                who, y, lengths = unpack(size.as_py(), asked_ids.as_py(), asked_vectors.as_py())
                out = []
                for at in range(0, len(who), 256):
                    part = slice(at, at + 256)
                    for q, rows in forest.search(y[part] / lengths[part, None], who[part], k, certainty):
                        score = (x[rows] * y[at + q]).sum(axis=1) / (norms[rows] * lengths[at + q])
                        order = np.lexsort((own[rows], -score))
                        best = order[np.sort(np.unique(own[rows][order], return_index=True)[1])[:k]]
                        out.append((np.full(len(best), who[at + q]), own[rows][best], score[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                     names=["query_id", "vec_id", "score"])
    # The stated queries meet all rows block by block: one row here is thousands of vectors.
    pairs = stored.crossJoin(asked).where("size = asked_size")
    found = (pairs.mapInArrow(answer, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    table = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return nearest_neighbours(table.where("vec_id % 50 = 0"), table)
