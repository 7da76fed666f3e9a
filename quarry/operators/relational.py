"""Relational helpers with a rule to hold: latest versions, top-k, ties, joins.

All of them add to the logical plan and trigger no action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order`` value.

    Rows equal in key and order must be identical copies, so any one of them
    is the answer.  Written as row_number over a key window with a ``= 1``
    filter: Spark plans a per-partition group limit before the shuffle, so a
    key crawled or versioned many times is cut down map-side and a hot key
    does not ship all of its rows to one task.
    """
    keys = _cols(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows of a total order (ties cut by the order's later keys).

    ``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject:
    each partition keeps only its own k best rows, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], k: int,
                    *order: Column, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    The ``rank <= k`` filter over row_number lets Spark insert a partial
    group limit before the shuffle, so each map task ships at most k rows per
    group; a group holding a third of the data is cut down before it moves.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def rows_with_extreme(df: DataFrame, measure: str, largest: bool = True) -> DataFrame:
    """Every row whose ``measure`` equals the overall maximum (or minimum).

    The extreme is one aggregated row joined back on the measure value: an
    equi-join against a single broadcast row, so all ties are kept without a
    sort or a cartesian product.
    """
    agg = F.max(measure) if largest else F.min(measure)
    extreme = df.agg(agg.alias("_extreme")).where(F.col("_extreme").isNotNull())
    return (df.join(F.broadcast(extreme), F.col(measure) == F.col("_extreme"))
              .drop("_extreme"))


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole value matches the regular expression.

    ``rlike`` searches anywhere in the value; anchoring with ``\\A`` and
    ``\\z`` around a non-capturing group makes it a whole-value match.
    """
    return col.rlike(r"\A(?:" + pattern + r")\z")


def broadcast_fixed(df: DataFrame) -> DataFrame:
    """Mark a table of business-fixed size (categories, languages, staff) for
    broadcast.  Growing tables are left to adaptive execution, which converts
    a join to broadcast only after measuring the side at run time."""
    return F.broadcast(df)


def aggregate_finalize(df: DataFrame, keys: dict[str, Column], measures: dict[str, Column],
                       finalize: dict[str, Column] | None = None) -> DataFrame:
    """A caller-defined keyed aggregate: derive the grouping keys, combine
    each group with built-in aggregate expressions (so the partial step runs
    map-side), then compute final fields from each aggregated row."""
    grouped = (df.groupBy(*[c.alias(n) for n, c in keys.items()])
               .agg(*[c.alias(n) for n, c in measures.items()]))
    return grouped.withColumns(finalize) if finalize else grouped
