"""Story analyses against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import stories as N
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir

CASES = [
    ("story_count", N.story_count_job, N.STORY_COUNT_SQL, False),
    ("lowest_score_stories", N.lowest_score_stories_job, N.LOWEST_SCORE_STORIES_SQL, True),
    ("best_average_url", N.best_average_url_job, N.BEST_AVERAGE_URL_SQL, True),
    ("author_domain_counts", N.author_domain_counts_job, N.AUTHOR_DOMAIN_COUNTS_SQL, True),
    ("domain_story_counts", N.domain_story_counts_job, N.DOMAIN_STORY_COUNTS_SQL, False),
    ("top_stories_per_month", N.top_stories_per_month_job, N.TOP_STORIES_PER_MONTH_SQL, False),
    ("author_activity_by_year", N.author_activity_by_year_job, N.AUTHOR_ACTIVITY_BY_YEAR_SQL, False),
    ("comment_thread_roots", N.comment_thread_roots_job, N.COMMENT_THREAD_ROOTS_SQL, False),
    ("story_comment_counts", N.story_comment_counts_job, N.STORY_COMMENT_COUNTS_SQL, False),
    ("title_word_counts", N.title_word_counts_job, N.TITLE_WORD_COUNTS_SQL, True),
    ("repeated_url_submissions", N.repeated_url_submissions_job,
     N.REPEATED_URL_SUBMISSIONS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, scale, name, job, sql, ordered):
    root = scale_dir(scale)
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same_rows(actual, expected, ordered=ordered)
