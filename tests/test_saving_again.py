"""Saving once more: after a run that died, and under a qualified table name."""

from __future__ import annotations

import os
import uuid

from quarry.operators.upsert import current_folders, load_path, read_current, upsert_latest
from quarry.plans.housing import NUMBER
from quarry.sources.files import save_table


def test_upsert_goes_on_after_a_dead_run(spark, scratch):
    path = os.path.join(scratch, f"upsert-{uuid.uuid4().hex}")
    rows = lambda *r: spark.createDataFrame(list(r), "id long, version long")
    upsert_latest(spark, path, rows((1, 1), (2, 1)), "id", "version")
    os.makedirs(load_path(path, 2))  # what a writer leaves that died before its commit
    upsert_latest(spark, path, rows((2, 2), (1, 0)), "id", "version")
    assert sorted(map(tuple, read_current(spark, path).collect())) == [(1, 1), (2, 2)]


def test_upsert_rewrites_only_partitions_that_change(spark, scratch):
    path = os.path.join(scratch, f"upsert-{uuid.uuid4().hex}")
    load = lambda *r: sorted(map(tuple, upsert_latest(
        spark, path, spark.createDataFrame(list(r), "id long, month int, version long"), "id", "version", "month").collect()), key=str)
    load((1, 1, 1), (2, 2, 1), (3, 3, 1), (None, 3, 1), (5, None, 1))
    before = current_folders(spark, path)
    # Same and older rows change nothing.
    load((1, 1, 1), (2, 9, 0), (None, 3, 1))
    assert current_folders(spark, path) == before
    # Row 2 moves to another month and empties its own; null keys and months are values like others.
    assert load((2, 3, 2), (None, 4, 2)) == sorted([(1, 1, 1), (2, 3, 2), (3, 3, 1), (None, 4, 2), (5, None, 1)], key=str)
    after = current_folders(spark, path)
    assert {f for f in after if f in before} == {f for f in before if f.endswith(("month=1", "PARTITION__"))}
    assert {f.partition("/")[2] for f in after if f not in before} == {"month=3", "month=4"}


def test_upsert_into_a_table_without_rows(spark, scratch):
    path = os.path.join(scratch, f"upsert-{uuid.uuid4().hex}")
    rows = lambda *r: spark.createDataFrame(list(r), "id long, month int, version long")
    assert upsert_latest(spark, path, rows(), "id", "version", "month").count() == 0
    assert upsert_latest(spark, path, rows((1, 1, 1)), "id", "version", "month").count() == 1


def test_qualified_table_is_replaced(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS saved_again")
    for n in (3, 5):
        assert save_table(spark.range(n), "saved_again.numbers").count() == n
    assert spark.table("saved_again.numbers").count() == 5


def test_incomes_that_only_a_cast_takes_for_numbers(spark):
    said = spark.createDataFrame([(t,) for t in ("12", " -3.5 ", "1e4", ".5", "NaN", "5d", "Infinity", "")], "t string")
    assert [r[0] for r in said.selectExpr(f"t rlike r'{NUMBER}'").collect()] == [True] * 4 + [False] * 4
