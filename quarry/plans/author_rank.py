"""Ranking authors by the replies they get, weighted by who replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lineage import cut
from quarry.plans.stories import current_items
from quarry.sources.tables import read_table


# Steps between two checkpoints.
STEPS = 10


def reply_counts(stories: DataFrame) -> DataFrame:
    """How often each author (``giver``) replied to another (``receiver``).

    Replies are comments on current items; deleted authors and replies to
    oneself don't count."""
    items = current_items(stories).select("id", "type", "author", "parent")
    parents = items.select(F.col("id").alias("parent"), F.col("author").alias("receiver"))
    return (items.where("type = 'comment'").join(parents, "parent").where("author <> receiver")
            .groupBy(F.col("author").alias("giver"), "receiver").agg(F.count("*").alias("replies")))


def author_reply_rank(stories: DataFrame, follow: float = 0.85, error: float = 5e-4) -> DataFrame:
    """Authors who gave or received replies, with both counts and their rank.

    An author's rank is ``follow`` times what the authors replying to them pass
    on, each sharing out their own rank by replies, plus an equal part for all;
    the rank of authors who reply to nobody goes to all alike.  Ranks add up to 1.

    Equal parts only scale the ranks.  So every author starts with a mass of 1,
    and each step sets it to 1 plus what came in.  Masses only grow, and what
    ``STEPS`` steps add shrinks at least by ``follow ** STEPS`` each time, which
    bounds all that is still to come.  As every mass is at least 1, the steps
    stop once no rank can be off by more than the share ``error``."""
    replies = cut(reply_counts(stories))
    given = replies.groupBy("giver").agg(F.sum("replies").alias("given"))
    shares = cut(replies.join(given, "giver").select("giver", "receiver", (follow * F.col("replies") / F.col("given")).alias("share")))
    authors = cut(replies.select(F.col("giver").alias("author"), F.col("replies").alias("given"), F.lit(0).alias("received"))
                  .unionByName(replies.select(F.col("receiver").alias("author"), F.lit(0).alias("given"), F.col("replies").alias("received")))
                  .groupBy("author").agg(F.sum("given").alias("replies_given"), F.sum("received").alias("replies_received")))
    mass, before, grown = authors.select("author", F.lit(1.0).alias("mass")), 0.0, float(authors.count())
    rest = follow ** STEPS / (1 - follow ** STEPS)
    while grown * rest > error:
        for _ in range(STEPS):
            passed = (mass.join(shares, F.col("author") == F.col("giver"))
                      .select(F.col("receiver").alias("author"), (F.col("mass") * F.col("share")).alias("mass")))
            mass = (passed.unionByName(authors.select("author", F.lit(1.0).alias("mass")))
                    .groupBy("author").agg(F.sum("mass").alias("mass")))
        mass = cut(mass)
        after = mass.agg(F.sum("mass")).first()[0]
        before, grown = after, after - before
    total = mass.agg(F.sum("mass").alias("total"))
    return (authors.join(mass, "author").crossJoin(F.broadcast(total))
            .select("author", "replies_given", "replies_received", (F.col("mass") / F.col("total")).alias("rank")))


def author_reply_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return author_reply_rank(read_table(spark, root, "stories"))
