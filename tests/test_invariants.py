"""Properties that must hold whatever the data or the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import casts as C
from quarry.plans import housing as H
from quarry.plans import population as P
from quarry.plans import rentals as R
from quarry.plans import stories as N
from tests.conftest import assert_same_rows, rows_of_spark, scale_dir

JOBS = [R.top_renters_job, R.film_rental_rank_by_category_job, R.renter_favorite_category_job,
        N.top_stories_per_month_job, N.lowest_score_stories_job, N.repeated_url_submissions_job,
        H.housing_summary_job, P.state_totals_job, C.actor_costar_pairs_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_partition_count(spark, job):
    root = scale_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of_spark(job(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(results[1], results[0], ordered=True)
    assert_same_rows(results[2], results[0], ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_population_totals_agree(spark, scale):
    places = P.read_table(spark, scale_dir(scale), "places")
    by_state = P.state_totals(places).agg(F.sum("pop_total")).first()[0]
    by_city = P.city_populations(places).agg(F.sum("pop_total")).first()[0]
    blank = (places.where(P.city_name(F.col("city")).isNull())
             .agg(F.coalesce(F.sum("pop"), F.lit(0))).first()[0])
    assert by_state == by_city + blank


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rented_and_never_rented_films_partition_all_films(spark, scale):
    root = scale_dir(scale)
    film, inventory, rental = (R.read_table(spark, root, t) for t in ("film", "inventory", "rental"))
    never = R.films_never_rented(film, inventory, rental).select("film_id")
    rented = (film.join(inventory.join(rental.select("inventory_id"), "inventory_id", "left_semi"),
                        "film_id", "left_semi").select("film_id"))
    assert never.join(rented, "film_id").count() == 0
    assert never.count() + rented.count() == film.count()


def test_current_items_have_one_row_per_id(spark):
    items = N.current_items(N.read_table(spark, scale_dir("odd"), "stories"))
    assert items.count() == items.select("id").distinct().count()
