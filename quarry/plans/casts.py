"""Actor co-star analyses over ``film_actor`` cast rows.

Actors are linked when they appear in a common film.  The graph is kept
bipartite (actor - film - actor) so that a film with a very large cast adds
one edge per cast member instead of one per pair of members.  Actor and film
ids share one node space by parity: actor ``a`` is node ``2a`` and film ``f``
is node ``2f + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import bfs_levels, connected_components
from quarry.operators.relational import top_k_per_group
from quarry.sources.tables import read_table


def _actor_node(col):
    return col * 2


def _film_node(col):
    return col * 2 + 1


def _node_actor(col):
    return F.shiftright(col, 1)


def cast_pairs(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) cast memberships with a known actor."""
    return (film_actor.where(F.col("actor_id").isNotNull())
            .select("actor_id", "film_id").distinct())


def actor_costar_pairs(film_actor: DataFrame, m: int = 3) -> DataFrame:
    """Pairs of actors sharing at least ``m`` distinct films.

    Exact prefix filtering instead of enumerating every pair in every cast:
    films are ordered by cast size (rarest first), and each actor keeps only
    its films outside its ``m - 1`` most common ones.  Two actors sharing
    ``m`` films must share one of those kept films, so candidate pairs only
    come from the short, rare ends of the film lists; large casts rarely
    contribute.  Candidates are then verified by counting their common films
    exactly.
    """
    pairs = cast_pairs(film_actor)
    enough = (pairs.groupBy("actor_id").agg(F.count("*").alias("_deg"))
              .where(F.col("_deg") >= m).select("actor_id"))
    pairs = pairs.join(enough, "actor_id", "left_semi")
    cast = pairs.groupBy("film_id").agg(F.count("*").alias("_cast"))
    ranked = pairs.join(cast, "film_id")
    common = top_k_per_group(ranked, "actor_id", max(m - 1, 0),
                             F.col("_cast").desc(), F.col("film_id").desc())
    prefix = ranked.join(common.select("actor_id", "film_id"), ["actor_id", "film_id"],
                         "left_anti").select("actor_id", "film_id")
    left = prefix.select(F.col("actor_id").alias("actor_a"), "film_id")
    right = prefix.select(F.col("actor_id").alias("actor_b"), "film_id")
    candidates = (left.join(right, "film_id").where(F.col("actor_a") < F.col("actor_b"))
                  .select("actor_a", "actor_b").distinct())
    films_a = pairs.select(F.col("actor_id").alias("actor_a"), "film_id")
    films_b = pairs.select(F.col("actor_id").alias("actor_b"), "film_id")
    shared = (candidates.join(films_a, "actor_a")
              .join(films_b, ["actor_b", "film_id"], "left_semi")
              .groupBy("actor_a", "actor_b").agg(F.count("*").alias("shared_films")))
    return (shared.where(F.col("shared_films") >= m)
            .orderBy(F.col("shared_films").desc(), "actor_a", "actor_b"))


ACTOR_COSTAR_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE actor_id IS NOT NULL)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM p a JOIN p b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 3 ORDER BY shared_films DESC, actor_a, actor_b
"""


def _bipartite_edges(film_actor: DataFrame) -> DataFrame:
    pairs = cast_pairs(film_actor)
    return pairs.select(_actor_node(F.col("actor_id")).alias("src"),
                        _film_node(F.col("film_id")).alias("dst"))


def actor_costar_components(film_actor: DataFrame) -> DataFrame:
    """Per actor: the smallest actor_id of its co-star component and the
    component's number of actors."""
    labels = connected_components(_bipartite_edges(film_actor))
    actors = (labels.where(F.col("node") % 2 == 0)
              .select(_node_actor(F.col("node")).alias("actor_id"), "label"))
    sizes = (actors.groupBy("label")
             .agg(F.min("actor_id").alias("component_id"),
                  F.count("*").alias("component_size")))
    return actors.join(sizes, "label").select("actor_id", "component_id", "component_size")


def actor_separation_degrees(film_actor: DataFrame, source: int | None = None) -> DataFrame:
    """Fewest co-star links from ``source`` (default the smallest actor_id)
    to every reachable actor, the source itself at 0."""
    pairs = cast_pairs(film_actor)
    if source is None:
        source = pairs.agg(F.min("actor_id")).first()[0]
        if source is None:
            return pairs.select(F.col("actor_id"), F.lit(0).alias("degree")).limit(0)
    edges = _bipartite_edges(film_actor)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    levels = bfs_levels(both, int(source) * 2)
    return (levels.where(F.col("node") % 2 == 0)
            .select(_node_actor(F.col("node")).alias("actor_id"),
                    (F.col("level") / 2).cast("int").alias("degree")))


def actor_costar_pairs_job(spark: SparkSession, root: str, m: int = 3) -> DataFrame:
    return actor_costar_pairs(read_table(spark, root, "film_actor"), m)


def actor_costar_components_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_costar_components(read_table(spark, root, "film_actor"))


def actor_separation_degrees_job(spark: SparkSession, root: str,
                                 source: int | None = None) -> DataFrame:
    return actor_separation_degrees(read_table(spark, root, "film_actor"), source)
