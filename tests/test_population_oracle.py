"""Population analyses against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import population as P
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir

CASES = [
    ("city_count", P.city_count_job, P.CITY_COUNT_SQL, False),
    ("city_populations", P.city_populations_job, P.CITY_POPULATIONS_SQL, True),
    ("cities_in_population_range", P.cities_in_population_range_job,
     P.CITIES_IN_POPULATION_RANGE_SQL, True),
    ("cities_from_zips_in_range", P.cities_from_zips_in_range_job,
     P.CITIES_FROM_ZIPS_IN_RANGE_SQL, True),
    ("state_totals", P.state_totals_job, P.STATE_TOTALS_SQL, True),
    ("state_average_city_population", P.state_average_city_population_job,
     P.STATE_AVERAGE_CITY_POPULATION_SQL, True),
    ("least_populated_state", P.least_populated_state_job, P.LEAST_POPULATED_STATE_SQL, True),
    ("state_population_centroids", P.state_population_centroids_job,
     P.STATE_POPULATION_CENTROIDS_SQL, False),
    ("cities_in_many_states", P.cities_in_many_states_job, P.CITIES_IN_MANY_STATES_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, scale, name, job, sql, ordered):
    root = scale_dir(scale)
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_oracle(spark, scale):
    root = scale_dir(scale)
    table, _ = P.places_ingest(P.read_table(spark, root, "places"))
    assert_same_rows(rows_of_spark(table), rows_of_duck(duck(root), P.PLACES_INGEST_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_city_count_within_five_percent(spark, scale):
    root = scale_dir(scale)
    est = P.approx_city_count_job(spark, root).first()[0]
    exact = P.city_count_job(spark, root).first()[0]
    assert abs(est - exact) <= 0.05 * exact
