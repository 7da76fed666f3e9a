"""Analyses of crawled news-site items.

Input: ``stories``, one row per crawl snapshot of an item (story, comment,
job, poll, pollopt).  An item may be crawled several times; the snapshot with
the greatest ``crawled_at`` is its current state, and "current items" below
always means that state.  Exact repeats of a snapshot collapse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.functions.text import url_host, words
from quarry.operators.graph import follow_to_root
from quarry.operators.lineage import cut
from quarry.operators.relational import latest_per_key, rows_with_extreme, top_k_per_group
from quarry.operators.upsert import upsert_latest
from quarry.session import fresh_path
from quarry.sources.files import save_table
from quarry.sources.tables import read_table

ITEM_COLUMNS = ["id", "type", "author", "timestamp", "title", "url", "text", "score",
                "parent", "dead", "crawled_at"]


def current_items(stories: DataFrame) -> DataFrame:
    """One row per item id: its latest crawl snapshot, all columns as stored."""
    return latest_per_key(stories, "id", "crawled_at").select(*ITEM_COLUMNS)


def _current_stories(stories: DataFrame) -> DataFrame:
    return current_items(stories).where(F.col("type") == "story")


_CURRENT_SQL = """
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC) AS rn FROM stories)
  WHERE rn = 1)
"""


def story_latest_snapshot_job(spark: SparkSession, root: str,
                              table_path: str | None = None) -> DataFrame:
    """Upsert the crawled snapshots under ``root`` into the current items
    table at ``table_path`` (by default a new table for this run): newer
    ``crawled_at`` wins, and re-running with the same or older snapshots
    changes nothing.  The table is stored by year of posting, so a load
    rewrites only the years of its new and changed items."""
    target = table_path or fresh_path(spark, "current_items")
    items = read_table(spark, root, "stories").withColumn("posted_year", F.year("timestamp"))
    return upsert_latest(spark, target, items, "id", "crawled_at", partition_by="posted_year").select(*ITEM_COLUMNS)


STORY_LATEST_SNAPSHOT_SQL = "WITH " + _CURRENT_SQL + "SELECT * FROM cur"


def count_items(items: DataFrame, item_type: str = "story") -> DataFrame:
    """Number of current items whose type equals ``item_type``."""
    return items.where(F.col("type") == item_type).agg(F.count("*").alias("story_count"))


def story_count(stories: DataFrame, item_type: str = "story") -> DataFrame:
    """``count_items`` of crawled snapshots."""
    return count_items(current_items(stories), item_type)


STORY_COUNT_SQL = "WITH " + _CURRENT_SQL + \
    "SELECT count(*) AS story_count FROM cur WHERE type = 'story'"


def lowest_scores(items: DataFrame) -> DataFrame:
    """Every current story holding the minimum score, ordered by id."""
    scored = items.where((F.col("type") == "story") & F.col("score").isNotNull())
    return (rows_with_extreme(scored, "score", largest=False)
            .select("id", "score", "title", "url", "author").orderBy("id"))


def lowest_score_stories(stories: DataFrame) -> DataFrame:
    """``lowest_scores`` of crawled snapshots."""
    return lowest_scores(current_items(stories))


LOWEST_SCORE_STORIES_SQL = "WITH " + _CURRENT_SQL + """,
s AS (SELECT * FROM cur WHERE type = 'story' AND score IS NOT NULL)
SELECT id, score, title, url, author FROM s WHERE score = (SELECT min(score) FROM s) ORDER BY id
"""

PERIOD = (datetime(2010, 1, 1, 0, 0, 1), datetime(2010, 12, 31, 23, 59, 59))
# The threshold is the best mean among groups with a real URL; null and empty
# URLs are groups of their own and appear when their mean reaches it.
BEST_AVERAGE_URL_QUERY = """
WITH g AS (
  SELECT url, avg(score) AS avg_score
  FROM {items}
  WHERE type = :item_type
    AND timestamp BETWEEN :start AND :end
  GROUP BY url)
SELECT url, avg_score FROM g
WHERE avg_score >= (SELECT max(avg_score) FROM g WHERE url IS NOT NULL AND url <> '')
ORDER BY avg_score DESC, url ASC NULLS FIRST
"""


def best_urls(items: DataFrame, item_type: str = "story", start: datetime = PERIOD[0],
              end: datetime = PERIOD[1]) -> DataFrame:
    """URL groups of one item type and period whose mean score reaches the
    best mean among non-empty URLs, best first.  Type and period are bound as
    a string and two timestamps, never pasted into the SQL text."""
    def bound(moment: datetime) -> Column:
        return F.expr(f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat(' ')}'")
    return items.sparkSession.sql(BEST_AVERAGE_URL_QUERY, items=items,
                                  args={"item_type": item_type, "start": bound(start), "end": bound(end)})


def best_average_url(spark: SparkSession, stories: DataFrame, item_type: str = "story",
                     start: datetime = PERIOD[0], end: datetime = PERIOD[1]) -> DataFrame:
    """``best_urls`` of crawled snapshots."""
    return best_urls(current_items(stories), item_type, start, end)


BEST_AVERAGE_URL_SQL = "WITH " + _CURRENT_SQL + """,
g AS (SELECT url, avg(score) AS avg_score FROM cur
      WHERE type = 'story'
        AND timestamp BETWEEN TIMESTAMP '2010-01-01 00:00:01' AND TIMESTAMP '2010-12-31 23:59:59'
      GROUP BY url)
SELECT url, avg_score FROM g
WHERE avg_score >= (SELECT max(avg_score) FROM g WHERE url IS NOT NULL AND url <> '')
ORDER BY avg_score DESC, url ASC NULLS FIRST
"""


def count_author_links(items: DataFrame, first: str = r"wirednews\.example",
                       second: str = r"dailytimes\.example") -> DataFrame:
    """For authors with stories linking to both patterns: how many of their
    current stories match each.  One pass: both counts are conditional
    aggregates of a single grouping, instead of two grouped subqueries
    joined together."""
    url = F.col("url")
    return (items.where((F.col("type") == "story") & F.col("author").isNotNull())
            .groupBy("author")
            .agg(F.count_if(url.rlike(first)).alias("first_count"),
                 F.count_if(url.rlike(second)).alias("second_count"))
            .where((F.col("first_count") > 0) & (F.col("second_count") > 0))
            .orderBy("author"))


def author_domain_counts(stories: DataFrame, *sites: str) -> DataFrame:
    """``count_author_links`` of crawled snapshots."""
    return count_author_links(current_items(stories), *sites)


AUTHOR_DOMAIN_COUNTS_SQL = "WITH " + _CURRENT_SQL + """
SELECT author,
       count(*) FILTER (WHERE regexp_matches(url, 'wirednews\\.example')) AS first_count,
       count(*) FILTER (WHERE regexp_matches(url, 'dailytimes\\.example')) AS second_count
FROM cur WHERE type = 'story' AND author IS NOT NULL
GROUP BY author HAVING first_count > 0 AND second_count > 0 ORDER BY author
"""


def domain_story_counts(stories: DataFrame) -> DataFrame:
    """Current stories, distinct authors and mean score per linked host
    (lower-cased, one leading ``www.`` removed)."""
    linked = (_current_stories(stories)
              .where(F.col("url").isNotNull() & (F.col("url") != "")
                     & F.col("url").contains("://"))
              .withColumn("host", url_host(F.col("url"))))
    return (linked.groupBy("host")
            .agg(F.count("*").alias("stories"),
                 F.count_distinct("author").alias("authors"),
                 F.avg("score").alias("avg_score")))


DOMAIN_STORY_COUNTS_SQL = "WITH " + _CURRENT_SQL + """
SELECT regexp_replace(lower(regexp_extract(url, '://([^/:]*)', 1)), '^www\\.', '') AS host,
       count(*) AS stories, count(DISTINCT author) AS authors, avg(score) AS avg_score
FROM cur WHERE type = 'story' AND url IS NOT NULL AND url <> '' AND contains(url, '://')
GROUP BY 1
"""


def host_story_trend(stories: DataFrame) -> DataFrame:
    """Current stories, distinct authors and mean score per linked host and
    calendar year of posting, to follow which sites rise and fall."""
    linked = (_current_stories(stories)
              .where(F.col("url").isNotNull() & (F.col("url") != "")
                     & F.col("url").contains("://")))
    return (linked.groupBy(url_host(F.col("url")).alias("host"),
                           F.year("timestamp").alias("year"))
            .agg(F.count("*").alias("stories"),
                 F.count_distinct("author").alias("authors"),
                 F.avg("score").alias("avg_score")))


HOST_STORY_TREND_SQL = "WITH " + _CURRENT_SQL + """
SELECT regexp_replace(lower(regexp_extract(url, '://([^/:]*)', 1)), '^www\\.', '') AS host,
       year(timestamp)::INTEGER AS year,
       count(*) AS stories, count(DISTINCT author) AS authors, avg(score) AS avg_score
FROM cur WHERE type = 'story' AND url IS NOT NULL AND url <> '' AND contains(url, '://')
GROUP BY 1, 2
"""


def top_stories_per_month(stories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring current stories of each calendar month (ties
    to the smaller id), ranked from 1."""
    scored = (_current_stories(stories).where(F.col("score").isNotNull())
              .withColumn("month", month_start(F.col("timestamp"))))
    return (top_k_per_group(scored, "month", k, F.col("score").desc(), F.col("id").asc())
            .select("month", "rank", "id", "score", "title"))


TOP_STORIES_PER_MONTH_SQL = "WITH " + _CURRENT_SQL + """,
r AS (SELECT date_trunc('month', timestamp)::DATE AS month, id, score, title,
             row_number() OVER (PARTITION BY date_trunc('month', timestamp)
                                ORDER BY score DESC, id) AS rank
      FROM cur WHERE type = 'story' AND score IS NOT NULL)
SELECT month, rank::INTEGER AS rank, id, score, title FROM r WHERE rank <= 10
"""


def author_activity_by_year(stories: DataFrame) -> DataFrame:
    """Per author and calendar year: items, stories, comments and the summed
    score of the stories (0 if none)."""
    t = F.col("type")
    return (current_items(stories).where(F.col("author").isNotNull())
            .groupBy("author", F.year("timestamp").alias("year"))
            .agg(F.count("*").alias("items"),
                 F.count_if(t == "story").alias("stories"),
                 F.count_if(t == "comment").alias("comments"),
                 F.coalesce(F.sum(F.when(t == "story", F.col("score"))), F.lit(0))
                 .cast("long").alias("story_score")))


AUTHOR_ACTIVITY_BY_YEAR_SQL = "WITH " + _CURRENT_SQL + """
SELECT author, year(timestamp)::INTEGER AS year, count(*) AS items,
       count(*) FILTER (WHERE type = 'story') AS stories,
       count(*) FILTER (WHERE type = 'comment') AS comments,
       coalesce(sum(score) FILTER (WHERE type = 'story'), 0)::BIGINT AS story_score
FROM cur WHERE author IS NOT NULL GROUP BY 1, 2
"""


def _thread_items(stories: DataFrame) -> DataFrame:
    """Current items narrowed to (id, parent, type) and checkpointed once:
    the thread jobs read it several times and are iterative anyway."""
    return cut(current_items(stories).select("id", "parent", "type"))


def _thread_roots(items: DataFrame) -> DataFrame:
    ids = items.select(F.col("id").alias("parent"))
    # A link exists only where the parent is itself a current item.
    links = (items.where(F.col("parent").isNotNull()).select("id", "parent")
             .join(ids, "parent", "left_semi"))
    roots = follow_to_root(links, node="id", parent="parent")
    with_parent = items.where(F.col("parent").isNotNull()).select("id")
    resolved = (with_parent.join(roots, "id", "left")
                .select("id", F.coalesce(F.col("root"), F.col("id")).alias("root_id"),
                        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth")))
    types = items.select(F.col("id").alias("root_id"), F.col("type").alias("root_type"))
    return (resolved.join(types, "root_id", "left")
            .select("id", "root_id", "root_type", "depth"))


def comment_thread_roots(stories: DataFrame) -> DataFrame:
    """For every current item with a parent: the item that starts its thread
    (following parent links while the parent is a current item), that root's
    type, and the number of links followed."""
    return _thread_roots(_thread_items(stories))


COMMENT_THREAD_ROOTS_SQL = "WITH RECURSIVE " + _CURRENT_SQL + """,
walk AS (
  SELECT c.id, c.id AS node, 0 AS depth FROM cur c WHERE c.parent IS NOT NULL
  UNION ALL
  SELECT w.id, p.id AS node, w.depth + 1 FROM walk w
  JOIN cur n ON n.id = w.node JOIN cur p ON p.id = n.parent),
ends AS (SELECT id, arg_max(node, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY id)
SELECT e.id, e.root_id, r.type AS root_type, e.depth::INTEGER AS depth
FROM ends e JOIN cur r ON r.id = e.root_id
"""


def story_comment_counts(stories: DataFrame) -> DataFrame:
    """Replies (comments at any depth) under each current story and the
    deepest of them; 0 and 0 for stories without replies."""
    items = _thread_items(stories)
    roots = _thread_roots(items)
    comments = (roots.join(items.where(F.col("type") == "comment").select("id"), "id",
                           "left_semi")
                .groupBy("root_id")
                .agg(F.count("*").alias("replies"), F.max("depth").alias("max_depth")))
    return (items.where(F.col("type") == "story").select("id")
            .join(comments.withColumnRenamed("root_id", "id"), "id", "left")
            .select("id", F.coalesce(F.col("replies"), F.lit(0)).alias("replies"),
                    F.coalesce(F.col("max_depth"), F.lit(0)).cast("int").alias("max_depth")))


STORY_COMMENT_COUNTS_SQL = COMMENT_THREAD_ROOTS_SQL.replace(
    "SELECT e.id, e.root_id, r.type AS root_type, e.depth::INTEGER AS depth\n"
    "FROM ends e JOIN cur r ON r.id = e.root_id\n", "") + """,
c AS (SELECT e.root_id, count(*) AS replies, max(e.depth) AS max_depth
      FROM ends e JOIN cur x ON x.id = e.id WHERE x.type = 'comment' GROUP BY 1)
SELECT s.id, coalesce(c.replies, 0) AS replies, coalesce(c.max_depth, 0)::INTEGER AS max_depth
FROM cur s LEFT JOIN c ON c.root_id = s.id WHERE s.type = 'story'
"""


def approx_distinct_authors_monthly(stories: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per calendar month over
    every snapshot row (repeats cannot change a distinct count)."""
    return (stories.where(F.col("author").isNotNull())
            .groupBy(month_start(F.col("timestamp")).alias("month"))
            .agg(F.approx_count_distinct("author", rsd).cast("double")
                 .alias("authors_estimate")))


def approx_score_quantiles(stories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact story count and approximate median and 90th percentile score per
    year, from mergeable quantile summaries (rank error about n/accuracy)."""
    scored = _current_stories(stories).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scored.groupBy(F.year("timestamp").alias("year"))
            .agg(F.count("*").alias("stories"), q.alias("_q"))
            .select("year", "stories", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def title_word_counts(stories: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word in current story titles and the
    number of titles containing it; most frequent first.

    Words are first counted per (title, word), so the second aggregation sees
    each title once per word and its partial step absorbs very common words."""
    titled = _current_stories(stories).where(F.col("title").isNotNull())
    per_title = (titled.select("id", F.explode(words(F.col("title"))).alias("word"))
                 .groupBy("id", "word").agg(F.count("*").alias("_n")))
    return (per_title.groupBy("word")
            .agg(F.sum("_n").alias("occurrences"), F.count("*").alias("titles"))
            .orderBy(F.col("occurrences").desc(), F.col("word").asc()))


TITLE_WORD_COUNTS_SQL = "WITH " + _CURRENT_SQL + """,
w AS (SELECT id, lower(unnest(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'))) AS word
      FROM cur WHERE type = 'story' AND title IS NOT NULL)
SELECT word, count(*) AS occurrences, count(DISTINCT id) AS titles FROM w
GROUP BY word ORDER BY occurrences DESC, word
"""


def title_word_trends(stories: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` words whose share of story titles grew most over the
    calendar year before, best first, ties by word.

    A word counts once per title.  Years that follow a year without stories are
    left out.  Within a year all growths a/n - b/m have one denominator, so
    they are ranked exactly by the integer a*m - b*n."""
    titled = (_current_stories(stories).where(F.col("title").isNotNull())
              .select(F.year("timestamp").alias("year"), F.array_distinct(words(F.col("title"))).alias("words")))
    years = titled.groupBy("year").agg(F.count("*").alias("n"))
    counts = titled.select("year", F.explode("words").alias("word")).groupBy("year", "word").agg(F.count("*").alias("titles"))
    # Each count also stands, one year on, as the one to compare with.
    both = (counts.select("year", "word", "titles", F.lit(0).alias("before"))
            .unionByName(counts.select((F.col("year") + 1).alias("year"), "word", F.lit(0).alias("titles"), F.col("titles").alias("before")))
            .groupBy("year", "word").agg(F.sum("titles").alias("titles"), F.sum("before").alias("before")))
    spans = years.join(years.select((F.col("year") + 1).alias("year"), F.col("n").alias("m")), "year")
    grown = (both.join(F.broadcast(spans), "year")
             .withColumn("gain", F.col("titles") * F.col("m") - F.col("before") * F.col("n")).where("gain > 0"))
    return (top_k_per_group(grown, "year", k, F.col("gain").desc(), F.col("word").asc())
            .select("year", "rank", "word", "titles", (F.col("titles") / F.col("n")).alias("share"),
                    (F.col("gain") / (F.col("n") * F.col("m"))).alias("growth")))


TITLE_WORD_TRENDS_SQL = "WITH " + _CURRENT_SQL + """,
t AS (SELECT id, year(timestamp) AS year, title FROM cur WHERE type = 'story' AND title IS NOT NULL),
y AS (SELECT year, count(*) AS n FROM t GROUP BY 1),
w AS (SELECT year, word, count(DISTINCT id) AS titles FROM (
        SELECT year, id, lower(unnest(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'))) AS word FROM t) GROUP BY 1, 2),
g AS (SELECT w.year, w.word, w.titles, a.n, b.n AS m, w.titles * b.n - coalesce(p.titles, 0) * a.n AS gain
      FROM w JOIN y a ON a.year = w.year JOIN y b ON b.year = w.year - 1
      LEFT JOIN w p ON p.year = w.year - 1 AND p.word = w.word)
SELECT * FROM (SELECT year, row_number() OVER (PARTITION BY year ORDER BY gain DESC, word) AS rank, word, titles,
                      titles / n AS share, gain / (n * m) AS growth FROM g WHERE gain > 0) WHERE rank <= 10
"""


def author_first_story_latency(stories: DataFrame) -> DataFrame:
    """Per author, days from their first item of any type to their first story."""
    return (current_items(stories).where(F.col("author").isNotNull()).groupBy("author")
            .agg(F.min("timestamp").alias("first_item_ts"), F.min(F.when(F.col("type") == "story", F.col("timestamp"))).alias("first_story_ts"))
            .withColumn("latency_days", F.datediff("first_story_ts", "first_item_ts")))


AUTHOR_FIRST_STORY_LATENCY_SQL = "WITH " + _CURRENT_SQL + """,
a AS (SELECT author, min(timestamp) AS first_item_ts, min(timestamp) FILTER (WHERE type = 'story') AS first_story_ts
      FROM cur WHERE author IS NOT NULL GROUP BY 1)
SELECT *, date_diff('day', first_item_ts::DATE, first_story_ts::DATE) AS latency_days FROM a
"""


def repeated_url_submissions(stories: DataFrame) -> DataFrame:
    """URLs submitted as stories by two or more ids, with the number of
    distinct authors and the earliest submission (ties to the smaller id)."""
    linked = _current_stories(stories).where(F.col("url").isNotNull() & (F.col("url") != ""))
    first = F.min(F.struct(F.col("timestamp"), F.col("id")))
    return (linked.groupBy("url")
            .agg(F.count_distinct("id").alias("submissions"),
                 F.count_distinct("author").alias("authors"),
                 first.alias("_first"))
            .where(F.col("submissions") >= 2)
            .select("url", "submissions", "authors",
                    F.col("_first.id").alias("first_id"),
                    F.col("_first.timestamp").alias("first_timestamp")))


REPEATED_URL_SUBMISSIONS_SQL = "WITH " + _CURRENT_SQL + """
SELECT url, count(DISTINCT id) AS submissions, count(DISTINCT author) AS authors,
       arg_min(id, (timestamp, id)) AS first_id, min(timestamp) AS first_timestamp
FROM cur WHERE type = 'story' AND url IS NOT NULL AND url <> ''
GROUP BY url HAVING count(DISTINCT id) >= 2
"""


def story_score_by_posting_hour(stories: DataFrame) -> DataFrame:
    """Current stories and their mean score by day of week (1 = Sunday) and
    hour of day of posting."""
    return (_current_stories(stories)
            .groupBy(F.dayofweek("timestamp").alias("weekday"), F.hour("timestamp").alias("hour"))
            .agg(F.count("*").alias("stories"), F.avg("score").alias("avg_score")))


STORY_SCORE_BY_POSTING_HOUR_SQL = "WITH " + _CURRENT_SQL + """
SELECT (dayofweek(timestamp) + 1)::INTEGER AS weekday, hour(timestamp)::INTEGER AS hour,
       count(*) AS stories, avg(score) AS avg_score
FROM cur WHERE type = 'story' GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Table entry points
# --------------------------------------------------------------------------

def _stories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stories")


def story_count_job(spark, root, item_type="story", table="story_count"):
    return save_table(story_count(_stories(spark, root), item_type), table)


def lowest_score_stories_job(spark, root, table="lowest_score_stories"):
    return save_table(lowest_score_stories(_stories(spark, root)), table).orderBy("id")


def best_average_url_job(spark, root, item_type="story", start=PERIOD[0].isoformat(),
                         end=PERIOD[1].isoformat(), table="best_average_url"):
    result = best_average_url(spark, _stories(spark, root), item_type,
                              datetime.fromisoformat(start), datetime.fromisoformat(end))
    return save_table(result, table).orderBy(F.col("avg_score").desc(),
                                              F.col("url").asc_nulls_first())


def author_domain_counts_job(spark, root, first=r"wirednews\.example",
                             second=r"dailytimes\.example", table="author_domain_counts"):
    return save_table(author_domain_counts(_stories(spark, root), first, second),
                      table).orderBy("author")


def domain_story_counts_job(spark, root):
    return domain_story_counts(_stories(spark, root))


def top_stories_per_month_job(spark, root, k=10):
    return top_stories_per_month(_stories(spark, root), k)


def author_activity_by_year_job(spark, root):
    return author_activity_by_year(_stories(spark, root))


def comment_thread_roots_job(spark, root):
    return comment_thread_roots(_stories(spark, root))


def story_comment_counts_job(spark, root):
    return story_comment_counts(_stories(spark, root))


def approx_distinct_authors_monthly_job(spark, root):
    return approx_distinct_authors_monthly(_stories(spark, root))


def approx_score_quantiles_job(spark, root):
    return approx_score_quantiles(_stories(spark, root))


def title_word_counts_job(spark, root):
    return title_word_counts(_stories(spark, root))


def repeated_url_submissions_job(spark, root):
    return repeated_url_submissions(_stories(spark, root))


def story_score_by_posting_hour_job(spark, root):
    return story_score_by_posting_hour(_stories(spark, root))


def host_story_trend_job(spark, root):
    return host_story_trend(_stories(spark, root))


def title_word_trends_job(spark, root, k=10):
    return title_word_trends(_stories(spark, root), k)


def author_first_story_latency_job(spark, root):
    return author_first_story_latency(_stories(spark, root))
