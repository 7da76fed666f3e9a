"""Housing analyses against independent DuckDB SQL over the same lines."""

from __future__ import annotations

import pytest

from quarry.plans import housing as H
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir


def _households(spark, root):
    return H.household_ratings(H.read_table(spark, root, "survey_lines"))


CASES = [
    ("survey_file_inventory", H.survey_file_inventory_job, H.SURVEY_FILE_INVENTORY_SQL, False),
    ("household_ratings", _households, H.HOUSEHOLD_RATINGS_SQL, False),
    ("housing_summary", H.housing_summary_job, H.HOUSING_SUMMARY_SQL, True),
    ("housing_rating_index", H.housing_rating_index_job, H.HOUSING_RATING_INDEX_SQL, False),
    ("housing_earner_income", H.housing_earner_income_job, H.HOUSING_EARNER_INCOME_SQL, False),
    ("housing_year_snapshot", H.housing_year_snapshot_job, H.HOUSING_YEAR_SNAPSHOT_SQL, True),
    ("housing_income_gap", H.housing_income_gap_job, H.HOUSING_INCOME_GAP_SQL, True),
    ("housing_trend", H.housing_trend_job, H.HOUSING_TREND_SQL, True),
    ("rating_income_correlation", H.rating_income_correlation_job,
     H.RATING_INCOME_CORRELATION_SQL, False),
    ("housing_tenure_share", H.housing_tenure_share_job, H.HOUSING_TENURE_SHARE_SQL, False),
    ("household_income_linear_fit", H.household_income_linear_fit_job,
     H.HOUSEHOLD_INCOME_LINEAR_FIT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, scale, name, job, sql, ordered):
    root = scale_dir(scale)
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same_rows(actual, expected, ordered=ordered, rel=1e-6)
