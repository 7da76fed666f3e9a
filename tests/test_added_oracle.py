"""Further rental, population and story reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from quarry.plans import housing as H
from quarry.plans import population as P
from quarry.plans import rentals as R
from quarry.plans import stories as N
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir

CASES = [
    ("category_return_compliance", R.category_return_compliance_job,
     R.CATEGORY_RETURN_COMPLIANCE_SQL),
    ("store_inventory_turnover", R.store_inventory_turnover_job, R.STORE_INVENTORY_TURNOVER_SQL),
    ("renter_churn_by_month", R.renter_churn_by_month_job, R.RENTER_CHURN_BY_MONTH_SQL),
    ("film_rental_seasonality", R.film_rental_seasonality_job, R.FILM_RENTAL_SEASONALITY_SQL),
    ("state_city_size_distribution", P.state_city_size_distribution_job,
     P.STATE_CITY_SIZE_DISTRIBUTION_SQL),
    ("story_score_by_posting_hour", N.story_score_by_posting_hour_job,
     N.STORY_SCORE_BY_POSTING_HOUR_SQL),
    ("host_story_trend", N.host_story_trend_job, N.HOST_STORY_TREND_SQL),
    ("housing_persons_distribution", H.housing_persons_distribution_job,
     H.HOUSING_PERSONS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, scale, name, job, sql):
    root = scale_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))
