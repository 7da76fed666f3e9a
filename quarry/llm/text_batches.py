"""Column functions over whole texts, run in bounded Arrow pieces inside tasks.

``append_text_columns`` is the frame of every per-document operator here: it
hands a function slices of the text column that hold a bounded number of
bytes (a longer text forms a slice of its own) and appends the columns the
function returns, so the memory of a task does not depend on the size of
Arrow batches or of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

PIECE_BYTES = 500_000
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of about BATCH_BYTES at most.

    An executor holds each batch several times, on both sides and on its way,
    and Spark's default lets one grow to 64 MB.  The setting stays in the
    session, as queries run later; one that the session already has is kept."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and its n + 1 offsets; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def bounded_slices(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes at most."""
    _, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(at, at[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end
        row = end


def append_text_columns(docs: DataFrame, text: str, schema: str,
                        make: Callable[[], Callable[..., list[pa.Array]]],
                        also: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns of ``schema`` computed from the ``text`` column.

    ``make`` runs once per task and returns the function that maps a slice of
    texts, and of the columns named in ``also``, to one Arrow array per new
    column.  All other columns pass through; a new column replaces an input column of the same name (in any case).
    """
    new = _parse_datatype_string(schema)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in docs.columns if c.lower() not in taken]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text_in"),
                         *[F.col(f"`{c}`").alias(f"_also_{i}") for i, c in enumerate(also)])
    out = StructType([source.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        names = kept + [f.name for f in new.fields]
        for batch in batches:
            texts = batch.column(len(kept))
            for start, end in bounded_slices(texts):
                part = [c.slice(start, end - start) for c in batch.columns]
                made = compute(*part[len(kept):])
                rest = part[:len(kept)]
                yield pa.RecordBatch.from_arrays(rest + made, names=names)

    return source.mapInArrow(run, out)
