"""Links within large groups of near copies, without comparing all pairs.

Members of a group differ from its core, the tokens that most of them have, in
few places.  A member's answers follow from these differences: if x lacks r(x)
tokens of the core and has a(x) others, then x and y share

    |core| - r(x) - r(y) + (tokens both lack) + (other tokens both have).

The first three terms alone decide most links, so one comparison with the
member nearest to the core links most of the group.  The remaining members can
only be linked with those that differ from the core in the same way, which an
index of the differences finds.  All counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.lineage import cut

# Smaller index lists are compared pair by pair.
SMALLEST_GROUP = 8


def near_groups(lists: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``group`` of sets that share many crowded index lists.

    Each list is headed by one of its members, in the same order for all lists,
    and each set follows the first head of its lists, then that one's head.
    Sets of which fewer than two fifths of the indexed tokens are in crowded
    lists share a passage at most and join no group."""
    head = F.min(F.struct(F.xxhash64("set_id").alias("order"), "set_id")).alias("head")
    crowded = lists.groupBy("token").agg(head, F.count("*").alias("members")).where(F.col("members") >= SMALLEST_GROUP).select("token", "head")
    heads = cut(lists.select("token", "set_id", "n").join(crowded, "token").groupBy("set_id", "n")
                .agg(F.min("head").alias("head"), F.count("*").alias("shared"))
                .where(5 * 100 * F.col("shared") >= 2 * (100 - percent) * F.col("n")).select("set_id", "head"))
    for _ in range(2):
        above = heads.select(F.col("set_id").alias("via"), F.col("head").alias("above"))
        heads = (heads.join(above, F.col("head.set_id") == F.col("via"), "left")
                 .select("set_id", F.least("head", F.coalesce("above", "head")).alias("head")))
    return heads.select("set_id", F.col("head.set_id").alias("group"))


def differences(sets: DataFrame) -> DataFrame:
    """How each member (``set_id``, ``group``, ``tokens``) differs from its
    group's core: ``missing`` and ``added`` tokens.  Sets that differ from it
    by more than half of its size don't belong to the group and are left out."""
    sizes = sets.groupBy("group").agg(F.count("*").alias("members")).where(F.col("members") >= SMALLEST_GROUP)
    core = (sets.select("group", F.explode("tokens").alias("token")).groupBy("group", "token").agg(F.count("*").alias("n"))
            .join(sizes, "group").where("2 * n > members").groupBy("group").agg(F.collect_list("token").alias("core")))
    return (sets.join(core, "group")
            .select("group", "set_id", F.size("tokens").alias("n"), F.size("core").alias("size"),
                    F.array_except("core", "tokens").alias("missing"), F.array_except("tokens", "core").alias("added"))
            .where(2 * (F.size("missing") + F.size("added")) <= F.col("size")))


def group_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect whatever members of one group the
    similarity of ``percent`` hundredths connects.

    With cost(x) = percent * n(x) + (100 + percent) * r(x), two members are
    linked if cost(x) + cost(y) <= (100 + percent) * (|core| + shared differences)."""
    each = 100 + percent
    costs = members.select("group", "set_id", "size", F.size("missing").alias("r"), F.size("added").alias("a"),
                           (percent * F.col("n") + each * F.size("missing")).alias("cost"))
    nearest = costs.groupBy("group").agg(F.min(F.struct("cost", "set_id")).alias("nearest"))
    ranked = cut(costs.join(nearest, "group").withColumn("easy", F.col("cost") + F.col("nearest.cost") <= each * F.col("size")))
    links = ranked.where(F.col("easy") & (F.col("set_id") != F.col("nearest.set_id"))).select(F.col("nearest.set_id").alias("src"), F.col("set_id").alias("dst"))

    def shared(kind: str, most: Column) -> DataFrame:
        """Pairs of a member not linked yet and any other that have a difference in common."""
        tokens = members.select("set_id", F.explode(kind).alias("token"))
        rows = ranked.join(tokens, "set_id").select("group", "token", "set_id", "size", "r", "a", "cost", "easy")
        hard = rows.where(~F.col("easy")).select("group", "token", *[F.col(c).alias(f"{c}_x") for c in ("set_id", "r", "a", "cost")])
        return (hard.join(rows, ["group", "token"])
                .where((F.col("set_id") != F.col("set_id_x")) & (F.col("cost") + F.col("cost_x") <= each * (F.col("size") + most)))
                .select(F.least("set_id", "set_id_x").alias("src"), F.greatest("set_id", "set_id_x").alias("dst"), (F.col("cost") + F.col("cost_x")).alias("cost"), "size"))
    # Either an added token is shared, or the missing ones alone suffice.
    missing, added = F.least("r", "r_x"), F.least("a", "a_x")
    pairs = shared("added", missing + added).unionByName(shared("missing", missing)).distinct()
    left, right = (members.select(F.col("set_id").alias(end), F.col("missing").alias(f"missing_{end}"), F.col("added").alias(f"added_{end}")) for end in ("src", "dst"))
    same = F.size(F.array_intersect("missing_src", "missing_dst")) + F.size(F.array_intersect("added_src", "added_dst"))
    found = pairs.join(left, "src").join(right, "dst").where(F.col("cost") <= each * (F.col("size") + same))
    return links.unionByName(found.select("src", "dst"))
