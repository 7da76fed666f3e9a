"""Rental ingest: CSV by position, quarantine, idempotent upsert by rental_id."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from quarry.functions.dates import parse_ts, whole_hours
from quarry.operators.upsert import read_current
from quarry.plans import rentals as R
from quarry.sources.files import write_csv
from quarry.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir


def _export(spark, scratch, df):
    path = os.path.join(scratch, f"rental-{uuid.uuid4().hex[:8]}.csv")
    write_csv(df, path)
    return path


def test_two_loads_and_a_rerun_equal_one_load(spark, scratch):
    root = scale_dir("odd")
    rental = read_table(spark, root, "rental")
    older = rental.where(F.col("last_update") < "2022-01-01")
    table = os.path.join(scratch, f"rentals-{uuid.uuid4().hex[:8]}")
    R.rental_ingest_job(spark, _export(spark, scratch, older), table)
    full = _export(spark, scratch, rental)
    R.rental_ingest_job(spark, full, table)
    again = R.rental_ingest_job(spark, full, table)
    assert_same_rows(rows_of_spark(again), rows_of_duck(duck(root), R.RENTAL_INGEST_SQL))
    months = read_current(spark, table).select("rental_month")
    assert months.where(F.col("rental_month").isNull()).count() == 0


def test_quarantine_holds_unparsable_dates(spark, scratch):
    root = scale_dir("odd")
    quarantine = os.path.join(scratch, f"q-{uuid.uuid4().hex[:8]}")
    R.rental_ingest_job(spark, _export(spark, scratch, read_table(spark, root, "rental")),
                        quarantine_path=quarantine)
    expected = duck(root).execute(
        "SELECT count(*) FROM rental "
        "WHERE try_strptime(rental_date, '%Y-%m-%d %H:%M:%S') IS NULL").fetchone()[0]
    assert spark.read.parquet(quarantine).count() == expected


def test_csv_reader_binds_by_position(spark, scratch):
    # Made-up export lines: CRLF endings, a header ending in a space, a doubled
    # quote, an extra trailing field and a non-numeric id.
    path = os.path.join(scratch, f"odd-{uuid.uuid4().hex[:8]}.csv")
    with open(path, "w", newline="") as fh:
        fh.write('id ,name \r\n1,"say ""hi"""\r\n2,plain,extra\r\nx,bad\r\n')
    rows = R.read_csv(spark, path, "id bigint, name string").collect()
    assert [tuple(r) for r in rows] == [(1, 'say "hi"'), (2, "plain"), (None, "bad")]


def test_later_version_with_a_bad_date_replaces_a_stored_rental(spark, scratch):
    # Made-up rental, whose second version has a zero date.
    fields = "rental_id long, rental_date string, inventory_id long, customer_id long, return_date string, staff_id long, last_update string"
    good = (1, "2021-03-01 10:00:00", 7, 3, None, 1, "2021-03-01 10:00:00")
    bad = (1, "0000-00-00 00:00:00", 7, 3, None, 1, "2021-03-02 10:00:00")
    names = [f.name for f in R.schemas.RENTAL.fields]
    table = os.path.join(scratch, f"rentals-{uuid.uuid4().hex[:8]}")
    left = [R.rental_ingest_job(spark, _export(spark, scratch, spark.createDataFrame([row], fields).select(*names)), table).count()
            for row in (good, bad, good)]
    assert left == [1, 0, 0]


def test_times_do_not_depend_on_the_session_zone(spark):
    # 2021-03-14 has 23 hours in New York, and no 02:30.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (spark.createDataFrame([("2021-03-14 02:30:00", "2021-03-15 02:29:59")], "a string, b string")
               .select(parse_ts(F.col("a")).alias("a"), parse_ts(F.col("b")).alias("b"))
               .select(F.col("a").cast("string"), whole_hours(F.col("a"), F.col("b")), whole_hours(F.col("b"), F.col("a"))).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2021-03-14 02:30:00", 23, -24)
