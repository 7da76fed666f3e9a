"""Exact positions in one order over a whole table, without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lineage import cut

# monotonically_increasing_id() holds the partition above these bits, the row below.
_ROW_BITS = 33


def with_positions(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append each row's place, from 1, in the given order of all rows.

    Rows are dealt out by range, so each task sorts one stretch of the order;
    the places before a stretch are the sum of the counts of those before it
    (one row per partition).  Rows that are equal in ``order`` go to one task
    and get consecutive places, so end the order with a column that differs.
    An input column called ``name`` is replaced."""
    others = [c for c in rows.columns if c.lower() != name.lower()]
    # Finding the ranges reads all rows once more, so they are computed before.
    placed = cut(cut(rows).repartitionByRange(*order).sortWithinPartitions(*order)
                 .select(*[F.col(f"`{c}`") for c in others], F.monotonically_increasing_id().alias("_at")))
    stretch = F.shiftright("_at", _ROW_BITS)
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(stretch.alias("_stretch")).count()
              .select("_stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    place = F.col("_before") + F.col("_at") - F.shiftleft(F.col("_stretch"), _ROW_BITS) + 1
    return (placed.withColumn("_stretch", stretch).join(F.broadcast(before), "_stretch")
            .select(*[F.col(f"`{c}`") for c in others], place.alias(name)))
