"""Reports from source to result, run twice to the same names, and their SQL."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import rental_facts
from quarry.plans.housing import LAYOUTS, parse_survey_lines
from quarry.sources.tables import read_table


def survey_line(year: int, **fields) -> str:
    """A made-up survey line of one vintage with the given fields in place."""
    line = ["0"] * 85
    for name, place in zip(("age", "region", "persons", "income", "location", "tenure"), LAYOUTS[year]):
        line[place] = str(fields.get(name, ""))
    return ",".join(line)


def test_field_places_of_every_vintage(spark):
    """Age, region, persons, income, location and tenure by their place in the files."""
    places = {2003: (1, 3, 12, 26, 75, 79), 2005: (1, 4, 3, 32, 75, 79), 2007: (1, 4, 3, 32, 75, 79),
              2009: (1, 4, 3, 33, 76, 80), 2011: (1, 3, 10, 32, 75, 79), 2013: (1, 3, 20, 32, 75, 79)}
    line = ",".join(str(i) for i in range(85))
    table = spark.createDataFrame([(f"thads{y}.txt", 1, line) for y in places], "file_name string, line_no long, line string")
    fields = [f"{name}_s" for name in ("age", "region", "persons", "income", "location", "tenure")]
    got = {r["year"]: tuple(int(r[f]) for f in fields) for r in parse_survey_lines(table).collect()}
    assert got == places


def test_common_and_missing_keys_are_spread(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    details = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("double"))
    common = rental_facts.common_keys(rows, "k")
    assert common == [1]
    joined = rental_facts.look_up(rows, details, "k", "id", common).collect()
    assert len(joined) == 1000
    assert all(r["double"] == (None if r["k"] is None or r["k"] >= 500 else 2 * r["k"]) for r in joined)
