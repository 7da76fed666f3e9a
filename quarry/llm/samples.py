"""Bounded, balanced samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 30


def id_remainder(key: str, buckets: int) -> Column:
    """crc32 of an id written as text, modulo ``buckets``; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % buckets


def balanced_sample(rows: DataFrame, label: str, key: str, text: str, most: int) -> DataFrame:
    """About ``most`` rows, shared evenly by the values of ``label``.

    Rows are chosen by a hash of ``key`` and ``text``, so the same table always
    gives the same sample, and rows with null or repeated keys are chosen like
    any others.  Rows that are equal throughout count once.  A label with fewer
    rows than its share keeps them all.  Rows without label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    place = F.xxhash64(key, text)
    different = F.least(F.count("*"), F.approx_count_distinct(place))
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(different).collect()}
    share = most / max(1, len(counts))
    chance = F.lit(0)
    for value, n in counts.items():
        chance = F.when(F.col(label) == value, int(_SHARES * min(1.0, share / n))).otherwise(chance)
    return rows.where(F.pmod(place, F.lit(_SHARES)) < chance).distinct()
