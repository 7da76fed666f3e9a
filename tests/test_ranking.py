"""Positions over a whole table against a plain sort."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.ranking import with_positions


def test_positions_follow_the_order(spark):
    rng = np.random.default_rng(1)
    rows = [(int(a) if a else None, i, "x") for i, a in enumerate(rng.integers(0, 30, 500))]
    table = spark.createDataFrame(rows, "a int, b int, POSITION string").repartition(7)
    got = with_positions(table, [F.col("a").desc(), F.col("b").asc()]).collect()
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["position"])] == [r[:2] for r in want]
    assert sorted(r["position"] for r in got) == list(range(1, 501))
    assert with_positions(table.where("false"), [F.col("a")]).count() == 0
