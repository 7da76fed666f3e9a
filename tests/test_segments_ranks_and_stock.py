"""Distance, stock, audit, inequality, rank and segment analyses against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.running import with_earlier
from quarry.plans import author_rank, catchment, income_inequality, rental_stock, renter_segments
from quarry.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir

CASES = [(rental_stock.film_stockouts_job, rental_stock.FILM_STOCKOUTS_SQL),
         (rental_stock.rental_audit_job, rental_stock.RENTAL_AUDIT_SQL),
         (income_inequality.housing_income_inequality_job, income_inequality.HOUSING_INCOME_INEQUALITY_SQL),
         (catchment.city_catchment_population_job, catchment.CITY_CATCHMENT_POPULATION_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = scale_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))


def test_earlier_rows_across_pieces(spark):
    rng = np.random.default_rng(2)
    rows = [(int(k), i, None if v == 0 else int(v)) for i, (k, v) in enumerate(zip(rng.integers(0, 3, 400), rng.integers(0, 90, 400)))]
    table = spark.createDataFrame(rows, "k int, at int, v int")
    for kind, plain in (("max", lambda x: max(x, default=None)), ("sum", sum)):
        got = with_earlier(table, ["k"], F.floor(F.col("at") / 7), [F.col("at")], F.col("v"), kind, "earlier").collect()
        assert len(got) == 400
        for r in got:
            assert r["earlier"] == plain([v for k, at, v in rows if k == r["k"] and at < r["at"] and v is not None])


def test_catchments_cross_the_date_line_and_the_poles(spark):
    rng = np.random.default_rng(3)
    # Made-up towns: a crowded spot at the date line, two polar ones, and others anywhere.
    spots = ([(180 - x if x > 0 else -180 - x, y) for x, y in rng.normal(0, 0.4, (120, 2))]
             + [(x, 89.8) for x in (-170.0, 10.0, 100.0)] + [(x, -89.9) for x in (-60.0, 120.0)]
             + [(x, y) for x, y in zip(rng.uniform(-180, 180, 60), rng.uniform(-90, 90, 60))])
    rows = [(f"{i}", f"city {i}", [float(x), float(y)], int(i % 9 + 1), "XX") for i, (x, y) in enumerate(spots)]
    places = spark.createDataFrame(rows, "zip_id string, city string, loc array<double>, pop long, state string")
    lon, lat = np.radians(np.array(spots)).T
    point = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    apart = 2 * catchment.EARTH_KM * np.arcsin(np.minimum(1, np.linalg.norm(point[:, None] - point[None], axis=2) / 2))
    for radius in (5.0, 50.0, 3000.0):
        got = {r["city"]: (r["catchment_pop"], r["zip_count"]) for r in catchment.city_catchment_population(places, radius).collect()}
        near = apart <= radius
        assert got == {f"CITY {i}": (int((near[i] * (np.arange(len(spots)) % 9 + 1)).sum()), int(near[i].sum())) for i in range(len(spots))}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_author_ranks_solve_their_equations(spark, scale):
    stories = read_table(spark, scale_dir(scale), "stories")
    pairs = author_rank.reply_counts(stories).collect()
    rows = author_rank.author_reply_rank(stories).collect()
    place = {r["author"]: i for i, r in enumerate(rows)}
    n, passed = len(rows), np.zeros((len(rows), len(rows)))
    for giver, receiver, replies in pairs:
        passed[place[receiver], place[giver]] = replies
    given = passed.sum(axis=0)
    assert [r["replies_given"] for r in rows] == given.tolist() and [r["replies_received"] for r in rows] == passed.sum(axis=1).tolist()
    spread = np.where(given > 0, passed / np.maximum(given, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    assert np.allclose([r["rank"] for r in rows], exact, rtol=5e-4, atol=0)


def test_no_replies_rank_nobody(spark):
    stories = read_table(spark, scale_dir("sf0.001"), "stories")
    assert author_rank.author_reply_rank(stories.where("type = 'story'")).count() == 0


def _check_segments(points: list[tuple], segments: list[int], k: int) -> None:
    x = np.array(points, float)
    dev = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(dev > 0, dev, 1)
    segments = np.array(segments)
    assert set(segments) == set(range(1, min(k, len(set(points))) + 1))
    centres = np.array([x[segments == s].mean(axis=0) for s in sorted(set(segments))])
    away = np.linalg.norm(x[:, None] - centres[None], axis=2)
    assert (away[np.arange(len(x)), segments - 1] <= away.min(axis=1) + 1e-9).mean() >= 0.98
    assert len(set(zip(points, segments.tolist()))) == len(set(points))


def test_segments_of_renters(spark):
    for scale in ("sf0.01", "odd"):
        rows = renter_segments.renter_segments_job(spark, scale_dir(scale)).collect()
        _check_segments([r[1:4] for r in rows], [r["segment"] for r in rows], 4)


def test_segments_of_few_and_equal_rows(spark):
    rng = np.random.default_rng(4)
    for rows in ([(1, 1.0)] * 5, [(1, 1.0), (2, 1.0), (2, 1.0)], [(i, float(i % 2)) for i in range(4)],
                 [(int(a), float(b)) for a, b in rng.integers(0, 30, (80, 2))]):
        got = renter_segments.cluster(spark.createDataFrame(rows, "a int, b double"), ("a", "b"), 4).collect()
        _check_segments([r[:2] for r in got], [r["segment"] for r in got], 4)
    assert renter_segments.cluster(spark.createDataFrame([], "a int, b double"), ("a", "b"), 4).count() == 0
