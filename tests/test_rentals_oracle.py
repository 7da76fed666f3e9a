"""Rental analyses against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import rentals as R
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir

CASES = [
    ("category_average_length", R.category_average_length_job, R.CATEGORY_AVERAGE_LENGTH_SQL, True),
    ("category_length_extremes", R.category_length_extremes_job, R.CATEGORY_LENGTH_EXTREMES_SQL, True),
    ("customers_with_without_category", R.customers_with_without_category_job,
     R.CUSTOMERS_WITH_WITHOUT_CATEGORY_SQL, True),
    ("top_actor_in_language", R.top_actor_in_language_job, R.TOP_ACTOR_IN_LANGUAGE_SQL, True),
    ("films_rented_for_days", R.films_rented_for_days_job, R.FILMS_RENTED_FOR_DAYS_SQL, True),
    ("largest_cast_actors", R.largest_cast_actors_job, R.LARGEST_CAST_ACTORS_SQL, True),
    ("overdue_rentals", R.overdue_rentals_job, R.OVERDUE_RENTALS_SQL, False),
    ("monthly_rentals_by_store", R.monthly_rentals_by_store_job, R.MONTHLY_RENTALS_BY_STORE_SQL, False),
    ("category_rental_income_monthly", R.category_rental_income_monthly_job,
     R.CATEGORY_RENTAL_INCOME_MONTHLY_SQL, False),
    ("top_renters", R.top_renters_job, R.TOP_RENTERS_SQL, True),
    ("film_rental_rank_by_category", R.film_rental_rank_by_category_job,
     R.FILM_RENTAL_RANK_BY_CATEGORY_SQL, False),
    ("films_never_rented", R.films_never_rented_job, R.FILMS_NEVER_RENTED_SQL, False),
    ("renter_favorite_category", R.renter_favorite_category_job, R.RENTER_FAVORITE_CATEGORY_SQL, False),
    ("store_staff_rental_counts", R.store_staff_rental_counts_job, R.STORE_STAFF_RENTAL_COUNTS_SQL, False),
    ("inventory_utilization", R.inventory_utilization_job, R.INVENTORY_UTILIZATION_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, scale, name, job, sql, ordered):
    root = scale_dir(scale)
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same_rows(actual, expected, ordered=ordered)
