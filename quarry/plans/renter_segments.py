"""Customers in segments of similar renting habits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lineage import cut
from quarry.plans.rentals import MONEY, current_rentals
from quarry.sources.tables import read_tables

MEASURES = ("rentals", "spend", "days_since_last")
Centre = tuple[float, ...]


def renter_measures(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per customer: current rentals, what they cost (nothing where copy or film
    is unknown), and days from the last one to the latest rental of all."""
    rates = inventory.join(film, "film_id").select("inventory_id", F.col("rental_rate").cast(MONEY).alias("rate"))
    rentals = current_rentals(rental).select("inventory_id", "customer_id", F.to_date("rental_ts").alias("day"))
    latest = rentals.where("customer_id is not null").agg(F.max("day").alias("latest"))
    return (rentals.where("customer_id is not null").join(rates, "inventory_id", "left")
            .groupBy("customer_id")
            .agg(F.count("*").alias("rentals"), F.coalesce(F.sum("rate"), F.lit(0)).cast("double").alias("spend"), F.max("day").alias("day"))
            .crossJoin(F.broadcast(latest))
            .select("customer_id", "rentals", "spend", F.datediff("latest", "day").alias("days_since_last")))


def _distances(point: list[Column], centres: list[Centre]) -> list[Column]:
    return [sum((x - F.lit(c)) ** 2 for x, c in zip(point, centre)) for centre in centres]


def _nearest(point: list[Column], centres: list[Centre]) -> Column:
    """Number of the nearest centre, from 1; the first of equally near ones."""
    near = _distances(point, centres)
    return F.array_position(F.array(*near), F.least(*near) if len(near) > 1 else near[0])


def cluster(points: DataFrame, measures: tuple[str, ...], k: int, unsettled: float = 0.002, rounds: int = 200) -> DataFrame:
    """Append ``segment``, 1 to k, found by k-means on standardised ``measures``.

    Rounds stop when at most the share ``unsettled`` of the rows would be nearer
    to the mean of another segment.  The first centres are rows far from each
    other, and a segment that loses all rows gets the row farthest from its own
    centre, so each has a row if the table has k different ones.  Equal rows
    share a segment."""
    stats = points.agg(*[f(m).alias(f"{n}_{m}") for m in measures for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    if stats[0] is None:
        return points.withColumn("segment", F.lit(1))
    point = [(F.col(m) - stats[f"mean_{m}"]) / (stats[f"dev_{m}"] or 1.0) for m in measures]

    def farthest(centres: list[Centre]) -> Centre:
        """The row farthest from the nearest of ``centres``."""
        away = F.least(*_distances(point, centres), F.lit(float("inf")))
        return tuple(points.agg(F.max(F.struct(away, *point))).first()[0])[1:]

    centres = [farthest([(0.0,) * len(measures)])]
    while len(centres) < k and (other := farthest(centres)) not in centres:
        centres.append(other)
    before, complete = centres, False
    for _ in range(rounds):
        own = _nearest(point, centres)
        found = {r["segment"]: r for r in points.groupBy(own.alias("segment")).agg(
            F.count("*").alias("n"), F.count_if(_nearest(point, before) != own).alias("moved"),
            *[F.avg(x).alias(f"x{i}") for i, x in enumerate(point)]).collect()}
        # From the second round on, ``centres`` are the means of the segments around ``before``.
        if complete and sum(r["moved"] for r in found.values()) <= unsettled * sum(r["n"] for r in found.values()):
            break
        complete, before = len(found) == len(centres), centres
        means = {i: tuple(r[f"x{j}"] for j in range(len(measures))) for i, r in found.items()}
        centres = [means.get(i + 1) or farthest(list(means.values())) for i in range(len(centres))]
    return points.withColumn("segment", _nearest(point, before).cast("int"))


def renter_segments(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 4) -> DataFrame:
    """Every customer with rentals, spend, days since the last rental and segment."""
    return cluster(cut(renter_measures(rental, inventory, film)), MEASURES, k)


def renter_segments_job(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return renter_segments(*read_tables(spark, root, "rental", "inventory", "film"), k)
