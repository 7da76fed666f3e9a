"""Approximate and learned answers: error bounds, brute force, held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import housing as H
from quarry.plans import rentals as R
from quarry.plans import stories as N
from quarry.sources.tables import read_table
from tests.conftest import duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("share", [0.01, 0.005, 0.03])
def test_heavy_renters_within_bounds(spark, scale, share):
    root = scale_dir(scale)
    con = duck(root)
    n = con.execute("SELECT count(*) FROM rental WHERE customer_id IS NOT NULL").fetchone()[0]
    truth = dict(con.execute("SELECT customer_id, count(*) FROM rental "
                             "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in R.approx_heavy_renters_job(spark, root, share).collect()}
    for cust, c in truth.items():
        if c >= share * n:
            assert cust in got
    for cust, est in got.items():
        assert truth[cust] >= (share - 0.001) * n
        assert abs(est - truth[cust]) <= 0.001 * n


def test_heavy_renters_bound_with_many_partitions(spark):
    # Made-up skewed values over 16 partitions, with more distinct values than
    # the sketch tracks, so that sketches are really merged and really shrunk.
    df = spark.range(0, 200000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50000).alias("customer_id"))
    truth = df.where("customer_id = 7").count()
    heavy = R.approx_heavy_renters(df, 0.2)
    assert "Python" not in heavy._jdf.queryExecution().executedPlan().toString()
    hits = heavy.collect()
    assert [r["customer_id"] for r in hits] == [7]
    assert abs(hits[0]["rows_estimate"] - truth) <= 0.001 * 200000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    root = scale_dir(scale)
    con = duck(root)
    exact = dict(con.execute(
        "SELECT date_trunc('month', try_strptime(rental_date, '%Y-%m-%d %H:%M:%S'))::DATE, "
        "count(DISTINCT customer_id) FROM rental WHERE customer_id IS NOT NULL "
        "AND try_strptime(rental_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1").fetchall())
    got = dict(R.approx_distinct_renters_monthly_job(spark, root).collect())
    assert set(got) == set(exact)
    for m, v in exact.items():
        assert abs(got[m] - v) <= 0.05 * v
    exact = dict(con.execute(
        "SELECT date_trunc('month', timestamp)::DATE, count(DISTINCT author) FROM stories "
        "WHERE author IS NOT NULL GROUP BY 1").fetchall())
    got = dict(N.approx_distinct_authors_monthly_job(spark, root).collect())
    assert set(got) == set(exact)
    for m, v in exact.items():
        assert abs(got[m] - v) <= 0.05 * v


def _rank_ok(values, q, v, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= q * n <= hi + tol * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    root = scale_dir(scale)
    con = duck(root)
    scores = {}
    for year, score in con.execute(
            "WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id "
            "ORDER BY crawled_at DESC) rn FROM stories) WHERE rn = 1) "
            "SELECT year(timestamp), score FROM cur WHERE type = 'story' "
            "AND score IS NOT NULL").fetchall():
        scores.setdefault(year, []).append(score)
    for r in N.approx_score_quantiles_job(spark, root).collect():
        vals = scores[r["year"]]
        assert r["stories"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.9, r["p90"])
    incomes = {}
    for row in H.household_ratings(read_table(spark, root, "survey_lines")).collect():
        incomes.setdefault((row["region"], row["year"]), []).append(row["income"])
    for r in H.approx_household_income_quantiles_job(spark, root).collect():
        vals = incomes[(r["region"], r["year"])]
        assert r["households"] == len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, q, r[col])


def test_category_model_beats_chance_on_held_out_rentals(spark):
    """Fit on rentals before a cut-off; the top three categories per renter
    must cover their later rentals far more often than three random picks."""
    root = scale_dir("sf0.01")
    rental, inventory, film = (read_table(spark, root, t) for t in ("rental", "inventory", "film"))
    before = rental.where(F.col("rental_date") < "2023-01-01")
    after = rental.where(F.col("rental_date") >= "2023-01-01")
    prefs = R.category_preferences(before, inventory, film)
    model = R.fit_category_model(prefs)
    users = prefs.select(F.col("customer_id").cast("int").alias("user")).distinct()
    top = R.recommend_categories(model, users, 3).select("customer_id", "category_id")
    later = R.category_preferences(after, inventory, film)
    total = later.agg(F.sum("rentals")).first()[0]
    hit = later.join(top, ["customer_id", "category_id"], "left_semi").agg(F.sum("rentals")).first()[0]
    categories = film.where(F.col("category_id").isNotNull()).select("category_id").distinct().count()
    assert hit / total > 1.5 * 3 / categories


def test_recommendations_are_unrented_best_sellers(spark):
    root = scale_dir("sf0.01")
    recs = R.renter_category_recommendations_job(spark, root)
    assert recs.count() > 0
    rows = recs.collect()
    assert all(1 <= r["category_rank"] <= 3 and 1 <= r["film_rank"] <= 5 for r in rows)
    con = duck(root)
    seen = set(con.execute("SELECT DISTINCT r.customer_id, i.film_id FROM rental r "
                           "JOIN inventory i ON i.inventory_id = r.inventory_id").fetchall())
    assert not any((r["customer_id"], r["film_id"]) in seen for r in rows)


def test_busy_renters_get_all_suggestions_available(spark):
    root = scale_dir("sf0.01")
    got = {}
    for r in R.renter_category_recommendations_job(spark, root).collect():
        key = (r["customer_id"], r["category_id"])
        got[key] = got.get(key, 0) + 1
    con = duck(root)
    sold = dict(con.execute("SELECT category_id, count(*) FROM film WHERE film_id IN (SELECT i.film_id FROM inventory i "
                            "JOIN rental r USING (inventory_id)) GROUP BY 1").fetchall())
    seen = {(c, k): n for c, k, n in con.execute(
        "SELECT r.customer_id, f.category_id, count(DISTINCT f.film_id) FROM rental r JOIN inventory i USING (inventory_id) "
        "JOIN film f ON f.film_id = i.film_id GROUP BY 1, 2").fetchall()}
    assert all(n == min(5, sold[key[1]] - seen.get(key, 0)) for key, n in got.items())


def test_suggestions_skip_rented_films_without_listing_all_sellers(spark):
    sellers = spark.createDataFrame([(1, r, 100 + r, f"F{r}") for r in range(1, 8)], "category_id long, rank int, film_id long, title string")
    recs = spark.createDataFrame([(7, 1), (8, 1), (9, 1)], "customer_id long, category_id long")
    seen = spark.createDataFrame([(7, 101), (7, 103), (7, 104), (7, 107), *[(8, 100 + r) for r in range(1, 7)]], "customer_id long, film_id long")
    found = R.best_sellers_not_rented(recs, seen, sellers, 3)
    rows = sorted((r["customer_id"], r["film_rank"], r["film_id"]) for r in found.collect())
    assert rows == [(7, 1, 102), (7, 2, 105), (7, 3, 106), (8, 1, 107), (9, 1, 101), (9, 2, 102), (9, 3, 103)]
    assert "sequence" not in found._jdf.queryExecution().optimizedPlan().toString()
