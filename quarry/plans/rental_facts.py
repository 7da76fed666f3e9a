"""One wide rentals table, so that rental reports need no further joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.operators.relational import broadcast_fixed
from quarry.plans.rentals import _CURRENT_RENTALS_SQL, current_rentals
from quarry.sources.files import save_table
from quarry.sources.tables import read_table

COLUMNS = ["rental_id", "month", "rental_ts", "return_ts", "days_out", "store_id", "staff_id", "customer_id", "first_name",
           "last_name", "film_id", "title", "category_name", "language_name", "rental_rate"]
# Rows without a key, or with a very common one, are spread over this many places.
SPREAD = 64


def look_up(rows: DataFrame, details: DataFrame, key: str, row_id: str, common: list | None = None) -> DataFrame:
    """Left join on ``key`` in which no key fills a task.

    Rows whose key is null match nothing, and those with one of the ``common``
    keys match a detail that is copied SPREAD times; both are dealt out by
    ``row_id``.  All other keys stay in one place."""
    is_common: Column = F.col(key).isin(*common) if common else F.lit(False)
    part = F.when(F.col(key).isNull() | is_common, F.pmod(F.xxhash64(row_id), F.lit(SPREAD))).otherwise(0)
    copies = F.when(is_common, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0))).cast("array<long>")
    return (rows.withColumn("_part", part)
            .join(details.withColumn("_part", F.explode(copies)), [key, "_part"], "left").drop("_part"))


def common_keys(rows: DataFrame, key: str, share: float = 0.02) -> list:
    """Keys that may hold at least ``share`` of the rows, at most 2 / share of them."""
    most = int(2 / share)
    top = rows.agg(F.expr(f"approx_top_k({key}, {most}, {20 * most})").alias("top"), F.count(key).alias("n")).first()
    return [item["item"] for item in top["top"] or [] if item["item"] is not None and item["count"] >= share * top["n"]]


def rental_facts(rental: DataFrame, inventory: DataFrame, film: DataFrame, category: DataFrame,
                 language: DataFrame, renters: DataFrame) -> DataFrame:
    """Every current rental with its copy's store, film, category and language
    and its renter's name.

    What is looked up through a null or unknown key is null; no rental is lost.
    ``days_out`` counts calendar days until the return, negative if earlier."""
    films = (film.select("film_id", "title", "rental_rate", "category_id", "language_id")
             .join(broadcast_fixed(category.select("category_id", F.col("name").alias("category_name"))), "category_id", "left")
             .join(broadcast_fixed(language.select("language_id", F.col("name").alias("language_name"))), "language_id", "left"))
    copies = inventory.select("inventory_id", "store_id", "film_id").join(films, "film_id", "left")
    named = renters.select("customer_id", "first_name", "last_name")
    rentals = look_up(current_rentals(rental), copies, "inventory_id", "rental_id", common_keys(rental, "inventory_id"))
    return (look_up(rentals, named, "customer_id", "rental_id", common_keys(rental, "customer_id"))
            .withColumn("month", month_start(F.col("rental_ts"))).withColumn("days_out", F.datediff("return_ts", "rental_ts"))
            .select(*COLUMNS))


RENTAL_FACTS_SQL = "WITH " + _CURRENT_RENTALS_SQL + """
SELECT r.rental_id, date_trunc('month', r.rental_ts)::DATE AS month, r.rental_ts, r.return_ts,
       date_diff('day', r.rental_ts::DATE, r.return_ts::DATE) AS days_out, i.store_id, r.staff_id, r.customer_id,
       c.first_name, c.last_name, i.film_id, f.title, g.name AS category_name, l.name AS language_name, f.rental_rate
FROM current_rentals r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN category g ON g.category_id = f.category_id LEFT JOIN language l ON l.language_id = f.language_id
LEFT JOIN renters c ON c.customer_id = r.customer_id
"""


def rental_facts_job(spark: SparkSession, root: str, table: str = "rental_facts") -> DataFrame:
    """Build the table, save it by month as ``table`` (replacing an earlier
    one), and return it as saved."""
    facts = rental_facts(*[read_table(spark, root, name) for name in ("rental", "inventory", "film", "category", "language", "renters")])
    return save_table(facts, table, partition_by=["month"]).select(*COLUMNS)
