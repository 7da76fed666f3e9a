"""Running maxima and sums per key, when one key may hold much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MERGE = {"max": (F.max, F.greatest),
          "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))}


def with_earlier(rows: DataFrame, keys: Sequence[str], piece: Column, order: Sequence[Column],
                 value: Column, kind: str, name: str) -> DataFrame:
    """Append the ``kind`` (``max`` or ``sum``) of ``value`` over all earlier
    rows of the same keys.  Before the first row it is null, or 0 for a sum.

    A plain window would sort all rows of a key in one task.  Here ``piece``
    parts them (a month, an income band): rows are compared within their piece,
    and each piece learns the result of those before it from one row per piece.
    Pieces must ascend along ``order``; equal rows in ``order`` come in any order."""
    total, merge = _MERGE[kind]
    keys = list(keys)
    parted = rows.withColumn("_piece", piece).withColumn("_value", value)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (parted.groupBy(*keys, "_piece").agg(total("_value").alias("_total"))
              .select(*keys, "_piece", total("_total").over(before).alias("_before")))
    within = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parted.join(pieces, [*keys, "_piece"])
            .withColumn(name, merge(F.col("_before"), total("_value").over(within)))
            .drop("_piece", "_value", "_before"))
