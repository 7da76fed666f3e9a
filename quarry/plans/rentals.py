"""Film-rental analyses over a snowflake schema.

Tables: ``category``, ``language``, ``film`` (carrying its ``category_id``),
``actor``, ``film_actor``, ``inventory`` (copies per store), ``renters``,
``staff`` and ``rental`` (row versions of rental events, exported as text).

Join strategy: ``category``, ``language`` and ``staff`` have a fixed size and
are broadcast explicitly.  Every other table grows with the business, so joins
against it are left to adaptive execution, which broadcasts a side only after
measuring it and splits skewed partitions (popular copies, the walk-in
account) when it has to shuffle.  Facts are aggregated before they are joined
to dimensions wherever the answer allows it.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import month_start, parse_date_part, parse_ts, whole_hours
from quarry.functions.numeric import mean_half_even
from quarry.operators.relational import (
    broadcast_fixed, full_match, latest_per_key, rows_with_extreme, top_k,
    top_k_per_group)
from quarry.sources import schemas
from quarry.operators.lineage import cut, prepare_checkpoints
from quarry.operators.upsert import upsert_latest
from quarry.session import fresh_path
from quarry.sources.files import read_csv, write_csv, write_parquet
from quarry.sources.tables import read_table

MONEY = T.DecimalType(18, 2)

# --------------------------------------------------------------------------
# Current rentals: one row per rental_id, latest version, parsed dates.
# --------------------------------------------------------------------------

CURRENT_RENTAL_COLUMNS = ["rental_id", "rental_ts", "inventory_id", "customer_id",
                          "return_ts", "staff_id", "last_update"]


def rental_versions(rental: DataFrame) -> DataFrame:
    """Latest row version per rental_id, with parsed timestamps.

    Adds ``rental_ts`` (null when the rental date does not parse),
    ``return_ts`` (null when null, empty or unparsable) and ``last_update``
    as a timestamp.
    """
    latest = latest_per_key(
        rental.withColumn("_updated", parse_ts(F.col("last_update"))),
        "rental_id", "_updated")
    return latest.select(
        "rental_id",
        parse_ts(F.col("rental_date")).alias("rental_ts"),
        "inventory_id", "customer_id",
        parse_ts(F.col("return_date")).alias("return_ts"),
        "staff_id",
        F.col("_updated").alias("last_update"),
        "rental_date")


def current_rentals(rental: DataFrame) -> DataFrame:
    """Rentals as they stand now: latest version per rental_id, rows whose
    rental date does not parse left out."""
    return (rental_versions(rental).where(F.col("rental_ts").isNotNull())
            .select(*CURRENT_RENTAL_COLUMNS))


def unparsable_rentals(rental: DataFrame) -> DataFrame:
    """The quarantine of ``current_rentals``: every exported row whose rental
    date does not parse (zero dates, date only), kept as exported."""
    return rental.where(parse_ts(F.col("rental_date")).isNull())


def rental_ingest_job(spark: SparkSession, csv_path: str, table_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Load exported rental rows (headed CSV, bound by position to the
    declared schema), quarantine rows whose rental date does not parse, and
    upsert all into the table at ``table_path`` (by default a new table),
    partitioned by rental month: per rental_id the latest ``last_update``
    wins, so re-running with the same rows changes nothing.  A version without
    a rental date also replaces older ones; it is stored under the month of
    its update and left out of the rentals returned."""
    rows = read_csv(spark, csv_path, schemas.RENTAL)
    write_parquet(unparsable_rentals(rows), quarantine_path or fresh_path(spark, "rental_quarantine"))
    current = (rental_versions(rows).select(*CURRENT_RENTAL_COLUMNS)
               .withColumn("rental_month", month_start(F.coalesce("rental_ts", "last_update"))))
    table = upsert_latest(spark, table_path or fresh_path(spark, "rentals"), current,
                          "rental_id", "last_update", partition_by="rental_month")
    return table.where("rental_ts is not null").select(*CURRENT_RENTAL_COLUMNS)


# --------------------------------------------------------------------------
# Category lengths
# --------------------------------------------------------------------------

def category_average_length(film: DataFrame, category: DataFrame) -> DataFrame:
    """Mean film length per category, rounded half-even to 2 decimals from the
    exact mean, ordered by category name then id.

    Films are reduced to one (sum, count) row per category before meeting the
    category table, so the join touches a handful of rows.
    """
    per_category = (film.where(F.col("category_id").isNotNull() & F.col("length").isNotNull())
                    .groupBy("category_id")
                    .agg(F.sum("length").alias("_total"), F.count("length").alias("_films")))
    return (per_category.join(broadcast_fixed(category), "category_id")
            .select("category_id",
                    F.col("name").alias("category_name"),
                    mean_half_even(F.col("_total"), F.col("_films"), 2).alias("avg_length"))
            .orderBy("category_name", "category_id"))


def category_length_extremes(film: DataFrame, category: DataFrame) -> DataFrame:
    """The category with the highest rounded mean length, then the one with
    the lowest; ties to the smaller category_id.  A lone category appears
    twice.  Both branches come from one aggregated relation."""
    means = category_average_length(film, category)
    longest = top_k(means, 1, F.col("avg_length").desc(), F.col("category_id").asc())
    shortest = top_k(means, 1, F.col("avg_length").asc(), F.col("category_id").asc())
    return longest.unionByName(shortest)


CATEGORY_AVERAGE_LENGTH_SQL = """
WITH s AS (
  SELECT category_id, sum(length) AS t, count(*) AS n
  FROM film WHERE category_id IS NOT NULL AND length IS NOT NULL
  GROUP BY category_id),
q AS (SELECT category_id, t * 100 // n AS quo, t * 100 % n AS rem, n FROM s)
SELECT q.category_id, c.name AS category_name,
       CAST(CASE WHEN 2 * rem > n OR (2 * rem = n AND quo % 2 = 1) THEN quo + 1
                 ELSE quo END AS DOUBLE) / 100 AS avg_length
FROM q JOIN category c ON c.category_id = q.category_id
ORDER BY category_name, q.category_id
"""

CATEGORY_LENGTH_EXTREMES_SQL = """
WITH s AS (
  SELECT category_id, sum(length) AS t, count(*) AS n
  FROM film WHERE category_id IS NOT NULL AND length IS NOT NULL
  GROUP BY category_id),
q AS (SELECT category_id, t * 100 // n AS quo, t * 100 % n AS rem, n FROM s),
m AS (
  SELECT q.category_id, c.name AS category_name,
         CAST(CASE WHEN 2 * rem > n OR (2 * rem = n AND quo % 2 = 1) THEN quo + 1
                   ELSE quo END AS DOUBLE) / 100 AS avg_length
  FROM q JOIN category c ON c.category_id = q.category_id)
(SELECT * FROM m ORDER BY avg_length DESC, category_id LIMIT 1)
UNION ALL
(SELECT * FROM m ORDER BY avg_length ASC, category_id LIMIT 1)
"""


# --------------------------------------------------------------------------
# Customers by category
# --------------------------------------------------------------------------

def customers_with_without_category(rental: DataFrame, inventory: DataFrame,
                                    film: DataFrame, category: DataFrame,
                                    renters: DataFrame, include: str = "Action",
                                    exclude: str = "(Comedy|Classics).*") -> DataFrame:
    """Renters who rented a film whose category name wholly matches
    ``include`` and never one wholly matching ``exclude``.

    The category patterns are evaluated on the small, fixed category table first, so
    only copies of flagged categories meet the rental fact table; the per
    customer flags are then one partially aggregated pass (maxima, so repeated
    and versioned rows need no de-duplication), and the result is semi-joined
    to the renters (never a left join plus a null test).
    """
    flagged = (category.select(
                   "category_id",
                   full_match(F.col("name"), include).alias("_inc"),
                   full_match(F.col("name"), exclude).alias("_exc"))
               .where(F.col("_inc") | F.col("_exc")))
    films = film.select("film_id", "category_id").join(broadcast_fixed(flagged), "category_id")
    copies = inventory.select("inventory_id", "film_id").join(films, "film_id")
    touched = (rental.where(F.col("customer_id").isNotNull())
               .select("customer_id", "inventory_id")
               .join(copies.select("inventory_id", "_inc", "_exc"), "inventory_id")
               .groupBy("customer_id")
               .agg(F.max(F.col("_inc").cast("int")).alias("_inc"),
                    F.max(F.col("_exc").cast("int")).alias("_exc")))
    wanted = touched.where((F.col("_inc") == 1) & (F.col("_exc") == 0)).select("customer_id")
    return (renters.select("customer_id", "first_name", "last_name")
            .join(wanted, "customer_id", "left_semi")
            .orderBy("last_name", "first_name", "customer_id"))


CUSTOMERS_WITH_WITHOUT_CATEGORY_SQL = """
WITH rc AS (
  SELECT DISTINCT r.customer_id, c.name
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN category c ON c.category_id = f.category_id
  WHERE r.customer_id IS NOT NULL)
SELECT customer_id, first_name, last_name FROM renters
WHERE customer_id IN (SELECT customer_id FROM rc WHERE regexp_full_match(name, 'Action'))
  AND customer_id NOT IN (SELECT customer_id FROM rc
                          WHERE regexp_full_match(name, '(Comedy|Classics).*'))
ORDER BY last_name, first_name, customer_id
"""


# --------------------------------------------------------------------------
# Actors
# --------------------------------------------------------------------------

def top_actor_in_language(film: DataFrame, film_actor: DataFrame, actor: DataFrame,
                          language: DataFrame, name: str = "English") -> DataFrame:
    """The actor with the most cast rows in films of the named language (ties
    to the smaller actor_id), chosen before the name lookup."""
    langs = language.where(F.col("name") == name).select("language_id")
    films = film.select("film_id", "language_id").join(broadcast_fixed(langs), "language_id")
    counts = (film_actor.where(F.col("actor_id").isNotNull())
              .join(films.select("film_id"), "film_id", "left_semi")
              .groupBy("actor_id").agg(F.count("*").alias("_films")))
    winner = top_k(counts, 1, F.col("_films").desc(), F.col("actor_id").asc())
    return (winner.join(actor, "actor_id", "left")
            .select("actor_id", "first_name", "last_name"))


TOP_ACTOR_IN_LANGUAGE_SQL = """
WITH c AS (
  SELECT fa.actor_id, count(*) AS n
  FROM film_actor fa JOIN film f ON f.film_id = fa.film_id
  JOIN language l ON l.language_id = f.language_id
  WHERE l.name = 'English' AND fa.actor_id IS NOT NULL
  GROUP BY fa.actor_id),
w AS (SELECT actor_id FROM c ORDER BY n DESC, actor_id LIMIT 1)
SELECT w.actor_id, a.first_name, a.last_name FROM w LEFT JOIN actor a ON a.actor_id = w.actor_id
"""


def largest_cast_actors(film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """Distinct actors of every film tied for the largest cast (repeated cast
    rows count), ordered by last name, first name, actor_id."""
    cast = film_actor.where(F.col("actor_id").isNotNull())
    sizes = cast.groupBy("film_id").agg(F.count("*").alias("_cast"))
    biggest = rows_with_extreme(sizes, "_cast").select("film_id")
    actors = cast.join(biggest, "film_id", "left_semi").select("actor_id").distinct()
    return (actors.join(actor, "actor_id", "left")
            .select("actor_id", "first_name", "last_name")
            .orderBy("last_name", "first_name", "actor_id"))


LARGEST_CAST_ACTORS_SQL = """
WITH s AS (SELECT film_id, count(*) AS n FROM film_actor WHERE actor_id IS NOT NULL GROUP BY 1),
b AS (SELECT film_id FROM s WHERE n = (SELECT max(n) FROM s)),
a AS (SELECT DISTINCT actor_id FROM film_actor
      WHERE actor_id IS NOT NULL AND film_id IN (SELECT film_id FROM b))
SELECT a.actor_id, x.first_name, x.last_name FROM a LEFT JOIN actor x ON x.actor_id = a.actor_id
ORDER BY last_name, first_name, actor_id
"""


# --------------------------------------------------------------------------
# Rental durations
# --------------------------------------------------------------------------

def films_rented_for_days(staff: DataFrame, inventory: DataFrame, rental: DataFrame,
                          name: str = "Mike", days: int = 10) -> DataFrame:
    """Distinct films rented for exactly ``days`` calendar days from copies
    held by stores where an employee with first name ``name`` works.

    The rental filter on the day count runs before the join, and the store
    list (from the fixed staff roster) is broadcast into the inventory scan.
    """
    stores = staff.where(F.col("first_name") == name).select("store_id").distinct()
    copies = (inventory.join(broadcast_fixed(stores), "store_id", "left_semi")
              .select("inventory_id", "film_id"))
    spans = (rental.select(
                 "inventory_id",
                 F.datediff(parse_date_part(F.col("return_date")),
                            parse_date_part(F.col("rental_date"))).alias("_days"))
             .where(F.col("_days") == days))
    return (spans.join(copies, "inventory_id")
            .agg(F.count_distinct("film_id").alias("film_count")))


FILMS_RENTED_FOR_DAYS_SQL = """
SELECT count(DISTINCT i.film_id) AS film_count
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE i.store_id IN (SELECT store_id FROM staff WHERE first_name = 'Mike')
  AND date_diff('day', try_strptime(substr(r.rental_date, 1, 10), '%Y-%m-%d')::DATE,
                try_strptime(substr(r.return_date, 1, 10), '%Y-%m-%d')::DATE) = 10
"""


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                    as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Current rentals returned after, or still out beyond, their due time
    (rental time plus the film's allowed days)."""
    as_of_ts = F.lit(_dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz")
    allowed = (inventory.select("inventory_id", "film_id")
               .join(film.select("film_id", "rental_duration"), "film_id"))
    due = (current_rentals(rental).select("rental_id", "customer_id", "inventory_id",
                                          "rental_ts", "return_ts")
           .join(allowed, "inventory_id")
           .withColumn("due_ts", F.col("rental_ts")
                       + F.make_dt_interval(days=F.col("rental_duration"))))
    late = due.where((F.col("return_ts") > F.col("due_ts"))
                     | (F.col("return_ts").isNull() & (as_of_ts > F.col("due_ts"))))
    return late.select(
        "rental_id", "customer_id", "film_id", "due_ts", "return_ts",
        whole_hours(F.col("due_ts"), F.coalesce(F.col("return_ts"), as_of_ts)).alias("hours_late"))


_CURRENT_RENTALS_SQL = """
cur AS (
  SELECT rental_id, inventory_id, customer_id, staff_id,
         try_strptime(rental_date, '%Y-%m-%d %H:%M:%S') AS rental_ts,
         try_strptime(return_date, '%Y-%m-%d %H:%M:%S') AS return_ts
  FROM (SELECT *, row_number() OVER (
          PARTITION BY rental_id
          ORDER BY try_strptime(last_update, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST) AS rn
        FROM rental) WHERE rn = 1),
current_rentals AS (SELECT * FROM cur WHERE rental_ts IS NOT NULL)
"""

RENTAL_INGEST_SQL = "WITH " + _CURRENT_RENTALS_SQL + """
SELECT c.rental_id, c.rental_ts, c.inventory_id, c.customer_id, c.return_ts, c.staff_id,
       try_strptime(r.last_update, '%Y-%m-%d %H:%M:%S') AS last_update
FROM current_rentals c
JOIN (SELECT rental_id, max(try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS lu
      FROM rental GROUP BY 1) m ON m.rental_id = c.rental_id
JOIN (SELECT DISTINCT rental_id, last_update FROM rental) r
  ON r.rental_id = c.rental_id AND try_strptime(r.last_update, '%Y-%m-%d %H:%M:%S') = m.lu
"""

OVERDUE_RENTALS_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
d AS (
  SELECT c.rental_id, c.customer_id, i.film_id, c.return_ts,
         c.rental_ts + to_days(f.rental_duration::INTEGER) AS due_ts
  FROM current_rentals c JOIN inventory i ON i.inventory_id = c.inventory_id
  JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, customer_id, film_id, due_ts, return_ts,
       floor(epoch(coalesce(return_ts, TIMESTAMP '2025-01-01 00:00:00') - due_ts) / 3600)::BIGINT
         AS hours_late
FROM d
WHERE return_ts > due_ts OR (return_ts IS NULL AND TIMESTAMP '2025-01-01 00:00:00' > due_ts)
"""


# --------------------------------------------------------------------------
# Monthly, per-store and per-customer reports
# --------------------------------------------------------------------------

def monthly_rentals_by_store(rental: DataFrame, inventory: DataFrame,
                             film: DataFrame) -> DataFrame:
    """Current rentals, distinct customers and rental income per store of the
    rented copy and calendar month.  Current rentals hold one row per
    rental_id, so rentals are a plain count.  Income is summed as decimal
    money, so it does not depend on how rows are partitioned."""
    copies = inventory.select("inventory_id", "store_id", "film_id")
    rates = film.select("film_id", F.col("rental_rate").cast(MONEY).alias("_rate"))
    return (current_rentals(rental).select("rental_id", "inventory_id", "customer_id", "rental_ts")
            .join(copies, "inventory_id")
            .join(rates, "film_id", "left")
            .groupBy("store_id", month_start(F.col("rental_ts")).alias("month"))
            .agg(F.count("*").alias("rentals"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("_rate").cast("double").alias("income")))


MONTHLY_RENTALS_BY_STORE_SQL = "WITH " + _CURRENT_RENTALS_SQL + """
SELECT i.store_id, date_trunc('month', c.rental_ts)::DATE AS month,
       count(DISTINCT c.rental_id) AS rentals, count(DISTINCT c.customer_id) AS customers,
       sum(f.rental_rate::DECIMAL(18,2))::DOUBLE AS income
FROM current_rentals c JOIN inventory i ON i.inventory_id = c.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
GROUP BY 1, 2
"""


def category_rental_income_monthly(rental: DataFrame, inventory: DataFrame,
                                   film: DataFrame, category: DataFrame) -> DataFrame:
    """Current rentals and rental income per film category and month; films
    without a category are left out.  Aggregated first, named last."""
    films = (film.where(F.col("category_id").isNotNull())
             .select("film_id", "category_id", F.col("rental_rate").cast(MONEY).alias("_rate")))
    per_cell = (current_rentals(rental).select("rental_id", "inventory_id", "rental_ts")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(films, "film_id")
                .groupBy("category_id", month_start(F.col("rental_ts")).alias("month"))
                .agg(F.count("*").alias("rentals"),
                     F.sum("_rate").cast("double").alias("income")))
    names = category.select("category_id", F.col("name").alias("category_name"))
    return (per_cell.join(broadcast_fixed(names), "category_id", "left")
            .select("category_id", "month", "category_name", "rentals", "income"))


CATEGORY_RENTAL_INCOME_MONTHLY_SQL = "WITH " + _CURRENT_RENTALS_SQL + """
SELECT f.category_id, date_trunc('month', c.rental_ts)::DATE AS month,
       any_value(k.name) AS category_name,
       count(DISTINCT c.rental_id) AS rentals,
       sum(f.rental_rate::DECIMAL(18,2))::DOUBLE AS income
FROM current_rentals c JOIN inventory i ON i.inventory_id = c.inventory_id
JOIN film f ON f.film_id = i.film_id
LEFT JOIN category k ON k.category_id = f.category_id
WHERE f.category_id IS NOT NULL
GROUP BY 1, 2
"""


def top_renters(rental: DataFrame, renters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct rental_ids over all rows
    (ties to the smaller customer_id), numbered from 1, with their names.

    Distinct counting goes through a (customer, rental) pre-aggregation, which
    spreads the hot walk-in account across tasks before its count is summed.
    """
    counts = (rental.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count_distinct("rental_id").alias("rentals")))
    best = top_k(counts, k, F.col("rentals").desc(), F.col("customer_id").asc())
    # The window below only ever sees the k rows kept by the limit.
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rentals").desc(), F.col("customer_id").asc())))
    names = renters.select("customer_id", "first_name", "last_name")
    return (ranked.join(names, "customer_id", "left")
            .select("rank", "customer_id", "rentals", "first_name", "last_name")
            .orderBy("rank"))


TOP_RENTERS_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals
           FROM rental WHERE customer_id IS NOT NULL GROUP BY 1),
t AS (SELECT *, row_number() OVER (ORDER BY rentals DESC, customer_id) AS rank FROM c)
SELECT t.rank::INTEGER AS rank, t.customer_id, t.rentals, r.first_name, r.last_name
FROM t LEFT JOIN renters r ON r.customer_id = t.customer_id
WHERE t.rank <= 10 ORDER BY rank
"""


def film_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct rental_ids per film over all rental rows.  The distinct count
    is planned as a partial aggregation on (film, rental) before the shuffle,
    which collapses repeats and versions map-side."""
    pairs = rental.select("rental_id", "inventory_id")
    return (pairs.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id")
            .agg(F.count_distinct("rental_id").alias("rentals")))


def film_rental_rank_by_category(rental: DataFrame, inventory: DataFrame,
                                 film: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` most-rented films of each category (ties to the smaller
    film_id), ranked from 1; all rented films if ``k`` is None."""
    counts = film_rentals(rental, inventory).join(
        film.where(F.col("category_id").isNotNull()).select("film_id", "category_id", "title"),
        "film_id")
    order = F.col("rentals").desc(), F.col("film_id").asc()
    if k is None:
        place = F.row_number().over(Window.partitionBy("category_id").orderBy(*order))
        ranked = counts.withColumn("rank", place)
    else:
        ranked = top_k_per_group(counts, "category_id", k, *order)
    return ranked.select("category_id", "rank", "film_id", "title", "rentals")


FILM_RENTAL_RANK_BY_CATEGORY_SQL = """
WITH c AS (SELECT i.film_id, count(DISTINCT r.rental_id) AS rentals
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1),
t AS (SELECT f.category_id, f.film_id, f.title, c.rentals,
             row_number() OVER (PARTITION BY f.category_id
                                ORDER BY c.rentals DESC, f.film_id) AS rank
      FROM c JOIN film f ON f.film_id = c.film_id WHERE f.category_id IS NOT NULL)
SELECT category_id, rank::INTEGER AS rank, film_id, title, rentals FROM t WHERE rank <= 5
"""


def films_never_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films none of whose copies appears in any rental row, with the number
    of copies stocked (0 for films without a copy)."""
    rented_copies = rental.select("inventory_id").distinct()
    rented_films = (inventory.join(rented_copies, "inventory_id", "left_semi")
                    .select("film_id").distinct())
    copies = inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    return (film.select("film_id", "title")
            .join(rented_films, "film_id", "left_anti")
            .join(copies, "film_id", "left")
            .select("film_id", "title", F.coalesce(F.col("copies"), F.lit(0)).alias("copies")))


FILMS_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies
FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i JOIN rental r ON r.inventory_id = i.inventory_id
                  WHERE i.film_id = f.film_id)
"""


def renter_favorite_category(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                             category: DataFrame) -> DataFrame:
    """Each customer's most-rented category (ties to the smaller id), with
    the rentals there and over all categories.

    Per (customer, category) counts are reduced to the winner with one
    aggregation whose partial step runs map-side, so the walk-in account's
    many rentals never gather in a single task."""
    rentals = (rental.where(F.col("customer_id").isNotNull())
               .select("customer_id", "rental_id", "inventory_id")
               .join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(film.where(F.col("category_id").isNotNull())
                     .select("film_id", "category_id"), "film_id"))
    per_cat = (rentals.groupBy("customer_id", "category_id")
               .agg(F.count_distinct("rental_id").alias("rentals")))
    best = (per_cat.groupBy("customer_id")
            .agg(F.max(F.struct(F.col("rentals"), (-F.col("category_id")).alias("neg_id")))
                 .alias("_best"),
                 F.sum("rentals").alias("total_rentals")))
    names = category.select("category_id", F.col("name").alias("category_name"))
    return (best.select("customer_id",
                        (-F.col("_best.neg_id")).alias("category_id"),
                        F.col("_best.rentals").alias("rentals"),
                        "total_rentals")
            .join(broadcast_fixed(names), "category_id", "left")
            .select("customer_id", "category_id", "category_name", "rentals", "total_rentals"))


RENTER_FAVORITE_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT r.customer_id, r.rental_id, f.category_id
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
           JOIN film f ON f.film_id = i.film_id
           WHERE r.customer_id IS NOT NULL AND f.category_id IS NOT NULL),
c AS (SELECT customer_id, category_id, count(DISTINCT rental_id) AS rentals FROM r GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rentals DESC, category_id) AS rn,
             sum(rentals) OVER (PARTITION BY customer_id) AS total_rentals FROM c)
SELECT t.customer_id, t.category_id, k.name AS category_name, t.rentals,
       t.total_rentals::BIGINT AS total_rentals
FROM t LEFT JOIN category k ON k.category_id = t.category_id WHERE rn = 1
"""


def store_staff_rental_counts(rental: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct rentals and distinct customers served per employee; every
    staff row appears, with zeros when it served nobody."""
    served = (rental.groupBy("staff_id")
              .agg(F.count_distinct("rental_id").alias("rentals"),
                   F.count_distinct("customer_id").alias("customers")))
    return (staff.select("staff_id", "first_name", "last_name", "store_id")
            .join(served, "staff_id", "left")
            .select("staff_id", "first_name", "last_name", "store_id",
                    F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
                    F.coalesce(F.col("customers"), F.lit(0)).alias("customers")))


STORE_STAFF_RENTAL_COUNTS_SQL = """
SELECT s.staff_id, s.first_name, s.last_name, s.store_id,
       count(DISTINCT r.rental_id) AS rentals, count(DISTINCT r.customer_id) AS customers
FROM staff s LEFT JOIN rental r ON r.staff_id = s.staff_id
GROUP BY 1, 2, 3, 4
"""


def inventory_utilization(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per stocked copy: current rentals, whole hours out (closed rentals with
    a return not before the rental), and rentals still open."""
    usage = (current_rentals(rental)
             .groupBy("inventory_id")
             .agg(F.count("*").alias("rentals"),
                  F.sum(F.when(F.col("return_ts") >= F.col("rental_ts"),
                               whole_hours(F.col("rental_ts"), F.col("return_ts"))))
                  .alias("hours_out"),
                  F.count_if(F.col("return_ts").isNull()).alias("open_rentals")))
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(usage, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
                    F.coalesce(F.col("hours_out"), F.lit(0)).cast("long").alias("hours_out"),
                    F.coalesce(F.col("open_rentals"), F.lit(0)).alias("open_rentals")))


INVENTORY_UTILIZATION_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
u AS (SELECT inventory_id, count(*) AS rentals,
             sum(CASE WHEN return_ts >= rental_ts
                      THEN floor(epoch(return_ts - rental_ts) / 3600) END) AS hours_out,
             count(*) FILTER (WHERE return_ts IS NULL) AS open_rentals
      FROM current_rentals GROUP BY 1)
SELECT i.inventory_id, i.film_id, i.store_id, coalesce(u.rentals, 0) AS rentals,
       coalesce(u.hours_out, 0)::BIGINT AS hours_out, coalesce(u.open_rentals, 0) AS open_rentals
FROM inventory i LEFT JOIN u ON u.inventory_id = i.inventory_id
"""


def approx_distinct_renters_monthly(rental: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per calendar month of the (parsable)
    rental date, from a HyperLogLog++ sketch merged across partitions."""
    return (rental.where(F.col("customer_id").isNotNull())
            .select("customer_id", parse_ts(F.col("rental_date")).alias("_ts"))
            .where(F.col("_ts").isNotNull())
            .groupBy(month_start(F.col("_ts")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("customers_estimate")))


def approx_heavy_renters(rental: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Customers holding at least ``share`` of all rental rows (non-null
    customer), with estimated row counts, from one mergeable frequency sketch:
    one bounded-memory pass, no per-customer shuffle.

    None below ``share - slack`` is reported, and estimates are at most
    ``slack`` times all rows too high."""
    # The sketch errs by 3.5 / (tracked / 0.75) of all rows at most: half of the smaller bound.
    tracked = math.ceil(5.25 / min(slack, share))
    most = math.ceil(2 / share)
    known = rental.select(F.col("customer_id").cast("long").alias("customer_id")).where("customer_id is not null")
    return (known.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(customer_id, {most}, {tracked})").alias("top"))
            .select("n", F.inline("top").alias("customer_id", "rows_estimate"))
            .where(F.col("rows_estimate") >= share * F.col("n")).drop("n"))


def category_return_compliance(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                               category: DataFrame) -> DataFrame:
    """Per film category and month of rental: current rentals already
    returned (return not before the rental), how many came back within the
    film's allowed days, and that share."""
    films = (film.where(F.col("category_id").isNotNull())
             .select("film_id", "category_id", "rental_duration"))
    closed = (current_rentals(rental)
              .where(F.col("return_ts").isNotNull() & (F.col("return_ts") >= F.col("rental_ts")))
              .select("inventory_id", "rental_ts", "return_ts")
              .join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(films, "film_id"))
    due = F.col("rental_ts") + F.make_dt_interval(days=F.col("rental_duration"))
    per_cell = (closed.groupBy("category_id", month_start(F.col("rental_ts")).alias("month"))
                .agg(F.count("*").alias("returned"),
                     F.count_if(F.col("return_ts") <= due).alias("on_time")))
    names = category.select("category_id", F.col("name").alias("category_name"))
    return (per_cell.join(broadcast_fixed(names), "category_id", "left")
            .select("category_id", "month", "category_name", "returned", "on_time",
                    (F.col("on_time") / F.col("returned")).alias("on_time_share")))


CATEGORY_RETURN_COMPLIANCE_SQL = "WITH " + _CURRENT_RENTALS_SQL + """
SELECT f.category_id, date_trunc('month', c.rental_ts)::DATE AS month,
       any_value(k.name) AS category_name, count(*) AS returned,
       count(*) FILTER (WHERE c.return_ts <= c.rental_ts + to_days(f.rental_duration::INTEGER))
         AS on_time,
       (count(*) FILTER (WHERE c.return_ts <= c.rental_ts + to_days(f.rental_duration::INTEGER)))
         ::DOUBLE / count(*) AS on_time_share
FROM current_rentals c JOIN inventory i ON i.inventory_id = c.inventory_id
JOIN film f ON f.film_id = i.film_id LEFT JOIN category k ON k.category_id = f.category_id
WHERE f.category_id IS NOT NULL AND c.return_ts IS NOT NULL AND c.return_ts >= c.rental_ts
GROUP BY 1, 2
"""


def store_inventory_turnover(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and month with rentals: copies the store stocks, current
    rentals of those copies that month, distinct copies rented, and rentals
    per stocked copy."""
    stock = inventory.groupBy("store_id").agg(F.count("*").alias("copies"))
    monthly = (current_rentals(rental).select("inventory_id", "rental_ts")
               .join(inventory.select("inventory_id", "store_id"), "inventory_id")
               .groupBy("store_id", month_start(F.col("rental_ts")).alias("month"))
               .agg(F.count("*").alias("rentals"),
                    F.count_distinct("inventory_id").alias("copies_rented")))
    return (monthly.join(stock, "store_id")
            .select("store_id", "month", "copies", "rentals", "copies_rented",
                    (F.col("rentals") / F.col("copies")).alias("rentals_per_copy")))


STORE_INVENTORY_TURNOVER_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
stock AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY 1),
m AS (SELECT i.store_id, date_trunc('month', c.rental_ts)::DATE AS month, count(*) AS rentals,
             count(DISTINCT c.inventory_id) AS copies_rented
      FROM current_rentals c JOIN inventory i ON i.inventory_id = c.inventory_id GROUP BY 1, 2)
SELECT m.store_id, m.month, s.copies, m.rentals, m.copies_rented,
       m.rentals::DOUBLE / s.copies AS rentals_per_copy
FROM m JOIN stock s ON s.store_id = m.store_id
"""


def film_rental_seasonality(rental: DataFrame, inventory: DataFrame,
                            film: DataFrame) -> DataFrame:
    """Current rentals per film category and month of the year (1-12, all
    years together) and their share of the category's rentals.  The share's
    window runs over the aggregated rows only: at most twelve per category."""
    per_cell = (current_rentals(rental).select("inventory_id", "rental_ts")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(film.where(F.col("category_id").isNotNull())
                      .select("film_id", "category_id"), "film_id")
                .groupBy("category_id", F.month("rental_ts").alias("month_of_year"))
                .agg(F.count("*").alias("rentals")))
    total = F.sum("rentals").over(Window.partitionBy("category_id"))
    return per_cell.withColumn("share", F.col("rentals") / total)


FILM_RENTAL_SEASONALITY_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
c AS (SELECT f.category_id, month(c.rental_ts)::INTEGER AS month_of_year, count(*) AS rentals
      FROM current_rentals c JOIN inventory i ON i.inventory_id = c.inventory_id
      JOIN film f ON f.film_id = i.film_id WHERE f.category_id IS NOT NULL GROUP BY 1, 2)
SELECT category_id, month_of_year, rentals,
       rentals::DOUBLE / sum(rentals) OVER (PARTITION BY category_id) AS share
FROM c
"""


def renter_churn_by_month(rental: DataFrame, renters: DataFrame) -> DataFrame:
    """Per home store and calendar month: renters active that month, renters
    whose last rental ever falls in that month (they never rented again),
    and that share.  The final month of the data is left out, since nobody
    can be known to have stopped in it yet.

    The data's final month is an uncorrelated scalar subquery: Spark
    evaluates it once and compares each row with the value, without a join."""
    months = (current_rentals(rental).where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start(F.col("rental_ts")).alias("month")))
    last = F.max("month").over(Window.partitionBy("customer_id"))
    final = months.agg(F.max("month")).scalar()
    return (months.distinct().withColumn("last", last)
            .join(renters.select("customer_id", "store_id"), "customer_id")
            .groupBy("store_id", "month")
            .agg(F.count("*").alias("active_renters"),
                 F.count_if(F.col("month") == F.col("last")).alias("churned"))
            .where(F.col("month") < final)
            .withColumn("churn_rate", F.col("churned") / F.col("active_renters")))


RENTER_CHURN_BY_MONTH_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_ts)::DATE AS month
      FROM current_rentals WHERE customer_id IS NOT NULL),
a AS (SELECT r.store_id, m.month, count(*) AS active_renters
      FROM m JOIN renters r ON r.customer_id = m.customer_id GROUP BY 1, 2),
l AS (SELECT r.store_id, x.month, count(*) AS churned
      FROM (SELECT customer_id, max(month) AS month FROM m GROUP BY 1) x
      JOIN renters r ON r.customer_id = x.customer_id GROUP BY 1, 2)
SELECT a.store_id, a.month, a.active_renters, coalesce(l.churned, 0) AS churned,
       coalesce(l.churned, 0)::DOUBLE / a.active_renters AS churn_rate
FROM a LEFT JOIN l ON l.store_id = a.store_id AND l.month = a.month
WHERE a.month < (SELECT max(month) FROM m)
"""


# --------------------------------------------------------------------------
# Recommendations
# --------------------------------------------------------------------------

def category_preferences(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Implicit feedback: distinct rentals per (customer, film category)."""
    return (rental.where(F.col("customer_id").isNotNull())
            .select("customer_id", "rental_id", "inventory_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.where(F.col("category_id").isNotNull())
                  .select("film_id", "category_id"), "film_id")
            .groupBy("customer_id", "category_id")
            .agg(F.count_distinct("rental_id").alias("rentals")))


def fit_category_model(preferences: DataFrame, rank: int = 8, iterations: int = 10,
                       reg: float = 0.1, alpha: float = 1.0, seed: int = 7):
    """Implicit-feedback ALS over (customer, category, rentals).  Ids are
    passed to ALS as integers, as it requires.  The factor RDDs are
    checkpointed every few iterations into the shared checkpoint folder, so a
    lost executor does not replay the whole fit.  Categories form a small
    fixed table, so their factors live in a single block; user factors keep
    ALS's default blocking, which spreads them over the cluster."""
    from pyspark.ml.recommendation import ALS
    prepare_checkpoints(preferences.sparkSession)
    als = ALS(userCol="user", itemCol="item", ratingCol="rentals", implicitPrefs=True,
              rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, seed=seed,
              nonnegative=True, coldStartStrategy="drop", checkpointInterval=5,
              numItemBlocks=1)
    return als.fit(preferences.select(F.col("customer_id").cast("int").alias("user"),
                                      F.col("category_id").cast("int").alias("item"),
                                      "rentals"))


def recommend_categories(model, users: DataFrame, categories: int) -> DataFrame:
    """Top ``categories`` categories per user from a fitted model, ranked.

    Categories are a fixed-size business table, so their factor vectors (one
    short row per category) are read once and inlined as a literal array;
    each user row then scores every category with column expressions and
    keeps the best.  No join of users against categories is planned."""
    factors = sorted((int(r["id"]), [float(v) for v in r["features"]])
                     for r in model.itemFactors.collect())
    table = F.array(*[F.struct(F.lit(cid).alias("item"),
                               F.array(*[F.lit(v) for v in vec]).alias("f"))
                      for cid, vec in factors])

    def score(item):
        dot = F.aggregate(F.zip_with(F.col("features"), item["f"], lambda a, b: a * b),
                          F.lit(0.0), lambda acc, x: acc + x)
        return F.struct((-dot).alias("neg_score"), item["item"].alias("item"))

    ranked = F.slice(F.array_sort(F.transform(table, score)), 1, categories)
    return (model.userFactors.join(users.select(F.col("user").alias("id")), "id", "left_semi")
            .select(F.col("id").cast("long").alias("customer_id"),
                    F.posexplode(ranked).alias("_pos", "_rec"))
            .select("customer_id", (F.col("_pos") + 1).alias("category_rank"),
                    F.col("_rec.item").cast("long").alias("category_id"),
                    (-F.col("_rec.neg_score")).alias("score")))


def best_sellers_not_rented(recs: DataFrame, seen: DataFrame, sellers: DataFrame, films: int) -> DataFrame:
    """The first ``films`` ``sellers`` (category_id, rank, film_id, title) of each
    recommended category that the customer has not ``seen`` (customer_id,
    film_id), numbered by ``film_rank``.

    The j-th film not rented stands at rank j plus the number of rented films
    that have fewer than j others before them.  So rented films are only
    counted, and no list of sellers is laid out for any customer."""
    own = ["customer_id", "category_id"]
    place = F.row_number().over(Window.partitionBy(*own).orderBy("rank"))
    before = F.array(*[F.count_if(F.col("others") < j) for j in range(1, films + 1)])
    rented = (seen.join(sellers.select("film_id", "category_id", "rank"), "film_id")
              .join(recs.select(*own), own, "left_semi")
              .withColumn("others", F.col("rank") - place).where(F.col("others") < films)
              .groupBy(*own).agg(before.alias("before")))
    none = F.array(*[F.lit(0).cast("long")] * films)
    return (recs.join(rented, own, "left")
            .select(*recs.columns, F.posexplode(F.coalesce("before", none)).alias("at", "rented"))
            .withColumn("film_rank", F.col("at") + 1).withColumn("rank", (F.col("film_rank") + F.col("rented")).cast("int"))
            .drop("at", "rented").join(sellers, ["category_id", "rank"]))


def renter_category_recommendations(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                    renters: DataFrame, categories: int = 3,
                                    films: int = 5) -> DataFrame:
    """For every renter with rental history: the ``categories`` film
    categories an implicit-feedback ALS model scores highest for them, and in
    each, the ``films`` best-selling films that they have not rented yet (all
    that are left, if fewer), best sellers first.

    Columns: customer_id, category_rank, category_id, score, film_rank,
    film_id, title.  The model learns from everyone's rentals.  ALS's top-k
    step works on blocks of user and category factors."""
    prefs = cut(category_preferences(rental, inventory, film))
    model = fit_category_model(prefs)
    users = (renters.select(F.col("customer_id").cast("int").alias("user"))
             .join(prefs.select(F.col("customer_id").cast("int").alias("user")).distinct(),
                   "user", "left_semi"))
    recs = recommend_categories(model, users, categories)
    sellers = cut(film_rental_rank_by_category(rental, inventory, film, k=None).drop("rentals"))
    seen = (rental.where(F.col("customer_id").isNotNull())
            .select("customer_id", "inventory_id").distinct()
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .select("customer_id", "film_id").distinct())
    return best_sellers_not_rented(recs, seen, sellers, films).select(
        "customer_id", "category_rank", "category_id", "score", "film_rank", "film_id", "title")


# --------------------------------------------------------------------------
# Table entry points: read the stored tables under ``root``.
# --------------------------------------------------------------------------

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def category_average_length_job(spark, root):
    return category_average_length(*_t(spark, root, "film", "category"))


def category_length_extremes_job(spark, root):
    return category_length_extremes(*_t(spark, root, "film", "category"))


def customers_with_without_category_job(spark, root, include="Action",
                                        exclude="(Comedy|Classics).*"):
    return customers_with_without_category(
        *_t(spark, root, "rental", "inventory", "film", "category", "renters"),
        include=include, exclude=exclude)


def top_actor_in_language_job(spark, root, name="English"):
    return top_actor_in_language(*_t(spark, root, "film", "film_actor", "actor", "language"),
                                 name=name)


def films_rented_for_days_job(spark, root, name="Mike", days=10):
    return films_rented_for_days(*_t(spark, root, "staff", "inventory", "rental"),
                                 name=name, days=days)


def largest_cast_actors_job(spark, root):
    return largest_cast_actors(*_t(spark, root, "film_actor", "actor"))


def overdue_rentals_job(spark, root, as_of="2025-01-01 00:00:00"):
    return overdue_rentals(*_t(spark, root, "rental", "inventory", "film"), as_of=as_of)


def monthly_rentals_by_store_job(spark, root):
    return monthly_rentals_by_store(*_t(spark, root, "rental", "inventory", "film"))


def category_rental_income_monthly_job(spark, root):
    return category_rental_income_monthly(
        *_t(spark, root, "rental", "inventory", "film", "category"))


def top_renters_job(spark, root, k=10):
    return top_renters(*_t(spark, root, "rental", "renters"), k=k)


def film_rental_rank_by_category_job(spark, root, k=5):
    return film_rental_rank_by_category(*_t(spark, root, "rental", "inventory", "film"), k=k)


def films_never_rented_job(spark, root):
    return films_never_rented(*_t(spark, root, "film", "inventory", "rental"))


def renter_favorite_category_job(spark, root):
    return renter_favorite_category(*_t(spark, root, "rental", "inventory", "film", "category"))


def store_staff_rental_counts_job(spark, root):
    return store_staff_rental_counts(*_t(spark, root, "rental", "staff"))


def inventory_utilization_job(spark, root):
    return inventory_utilization(*_t(spark, root, "inventory", "rental"))


def approx_distinct_renters_monthly_job(spark, root):
    return approx_distinct_renters_monthly(read_table(spark, root, "rental"))


def approx_heavy_renters_job(spark, root, share=0.01):
    return approx_heavy_renters(read_table(spark, root, "rental"), share)


def renter_category_recommendations_job(spark, root, categories=3, films=5):
    return renter_category_recommendations(
        *_t(spark, root, "rental", "inventory", "film", "renters"),
        categories=categories, films=films)


def category_return_compliance_job(spark, root):
    return category_return_compliance(*_t(spark, root, "rental", "inventory", "film", "category"))


def store_inventory_turnover_job(spark, root):
    return store_inventory_turnover(*_t(spark, root, "rental", "inventory"))


def film_rental_seasonality_job(spark, root):
    return film_rental_seasonality(*_t(spark, root, "rental", "inventory", "film"))


def renter_churn_by_month_job(spark, root):
    return renter_churn_by_month(*_t(spark, root, "rental", "renters"))


def current_rentals_job(spark, root):
    return current_rentals(read_table(spark, root, "rental"))


# --------------------------------------------------------------------------
# CSV exports: the rental questions as file-to-file jobs.
# --------------------------------------------------------------------------

CSV_SCHEMAS = {
    "category": schemas.CATEGORY, "language": schemas.LANGUAGE, "film": schemas.FILM,
    "actor": schemas.ACTOR, "film_actor": schemas.FILM_ACTOR,
    "inventory": schemas.INVENTORY, "renters": schemas.RENTERS,
    "staff": schemas.STAFF, "rental": schemas.RENTAL,
}

RESULT_SCHEMAS = {
    "category_average_length": "category_id bigint, category_name string, avg_length double",
    "category_length_extremes": "category_id bigint, category_name string, avg_length double",
    "customers_with_without_category": "customer_id bigint, first_name string, last_name string",
    "top_actor_in_language": "actor_id bigint, first_name string, last_name string",
    "films_rented_for_days": "film_count bigint",
    "largest_cast_actors": "actor_id bigint, first_name string, last_name string",
}

# Results of fixed size go to one file; a customer list grows with the data
# and is written in parallel.
_SINGLE_FILE = {"category_average_length", "category_length_extremes",
                "top_actor_in_language", "films_rented_for_days"}

_ORDER = {
    "category_average_length": ["category_name", "category_id"],
    "customers_with_without_category": ["last_name", "first_name", "customer_id"],
    "largest_cast_actors": ["last_name", "first_name", "actor_id"],
}


def read_csv_tables(spark: SparkSession, csv_dir: str, *names: str) -> list[DataFrame]:
    """Read exported rental tables ``<csv_dir>/<name>.csv`` by position."""
    return [read_csv(spark, f"{csv_dir.rstrip('/')}/{n}.csv", CSV_SCHEMAS[n]) for n in names]


def run_csv_export(spark: SparkSession, question: str, csv_dir: str, out_dir: str,
                   **params) -> DataFrame:
    """Answer one rental question from CSV inputs and write the answer as
    headed CSV to ``out_dir``, failing if that folder exists.  Returns the
    answer as read back from the written files."""
    inputs = {
        "category_average_length": ("film", "category"),
        "category_length_extremes": ("film", "category"),
        "customers_with_without_category": ("rental", "inventory", "film", "category",
                                            "renters"),
        "top_actor_in_language": ("film", "film_actor", "actor", "language"),
        "films_rented_for_days": ("staff", "inventory", "rental"),
        "largest_cast_actors": ("film_actor", "actor"),
    }[question]
    fn = globals()[question]
    result = fn(*read_csv_tables(spark, csv_dir, *inputs), **params)
    write_csv(result, out_dir, mode="errorifexists", single_file=question in _SINGLE_FILE)
    back = read_csv(spark, out_dir, RESULT_SCHEMAS[question])
    order = _ORDER.get(question)
    return back.orderBy(*order) if order else back
