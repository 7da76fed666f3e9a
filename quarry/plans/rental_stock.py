"""How copies move between shelf and customers, and where the records disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.operators.relational import broadcast_fixed
from quarry.operators.running import with_earlier
from quarry.plans.rentals import _CURRENT_RENTALS_SQL, current_rentals
from quarry.sources.tables import read_tables


def _seconds(ts: Column) -> Column:
    """Seconds since 1970 by the clock on the wall."""
    return (F.datediff(ts, F.lit("1970-01-01")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def _with_earlier_return(rentals: DataFrame) -> DataFrame:
    """Append the latest return among the copy's earlier rentals."""
    return with_earlier(rentals, ["inventory_id"], month_start(F.col("rental_ts")),
                        [F.col("rental_ts"), F.col("rental_id")], F.col("return_ts"), "max", "earlier_return")


def film_stockouts(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and film: its copies, how many were out at once at most, and
    the whole hours during which none was left.

    Rentals count from going out until just before their return; unreturned
    ones and returns before the rental don't count.  Where rentals of one copy
    overlap, each adds only the time after all earlier returns, so a copy is
    never out twice.  Every stretch then adds one copy when it begins and takes
    it off when it ends, and the running sum of these changes is the number out.
    The time spent at a level is the sum of the moments at which it is left
    minus those at which it is reached."""
    lent = current_rentals(rental).where("return_ts > rental_ts").select("rental_id", "inventory_id", "rental_ts", "return_ts")
    out = (_with_earlier_return(lent)
           .select("inventory_id", _seconds(F.greatest("rental_ts", "earlier_return")).alias("begin"), _seconds(F.col("return_ts")).alias("end"))
           .where("end > begin"))
    changes = (out.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
               .select("store_id", "film_id", F.explode(F.array(
                   F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("event"))
               .groupBy("store_id", "film_id", F.col("event.at").alias("at")).agg(F.sum("event.change").alias("change"))
               .where("change <> 0"))
    copies = inventory.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    month = F.floor(F.col("at") / (30 * 86400))
    levels = (with_earlier(changes, ["store_id", "film_id"], month, [F.col("at")], F.col("change"), "sum", "level_before")
              .join(copies, ["store_id", "film_id"])
              .withColumn("level", F.col("level_before") + F.col("change")))
    none_left = F.sum(F.when(F.col("level_before") == F.col("copies"), F.col("at")).otherwise(0)
                      - F.when(F.col("level") == F.col("copies"), F.col("at")).otherwise(0))
    found = levels.groupBy("store_id", "film_id").agg(F.max("level").alias("peak_out"), none_left.alias("seconds"))
    return (copies.join(found, ["store_id", "film_id"], "left")
            .select("store_id", "film_id", "copies", F.coalesce("peak_out", F.lit(0)).alias("peak_out"),
                    F.floor(F.coalesce("seconds", F.lit(0)) / 3600).alias("stockout_hours")))


FILM_STOCKOUTS_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
lent AS (SELECT i.store_id, i.film_id, i.inventory_id, r.rental_ts AS b, r.return_ts AS e
         FROM current_rentals r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE r.return_ts > r.rental_ts),
moments AS (SELECT store_id, film_id, t, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS next
            FROM (SELECT store_id, film_id, b AS t FROM lent UNION SELECT store_id, film_id, e FROM lent)),
levels AS (SELECT m.store_id, m.film_id, m.t, any_value(m.next) AS next, count(DISTINCT l.inventory_id) AS level
           FROM moments m JOIN lent l ON l.store_id = m.store_id AND l.film_id = m.film_id AND l.b <= m.t AND m.t < l.e
           GROUP BY 1, 2, 3),
copies AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2)
SELECT c.store_id, c.film_id, c.copies, coalesce(max(l.level), 0) AS peak_out,
       floor(coalesce(sum(epoch(l.next - l.t)) FILTER (WHERE l.level = c.copies), 0) / 3600)::BIGINT AS stockout_hours
FROM copies c LEFT JOIN levels l ON l.store_id = c.store_id AND l.film_id = c.film_id GROUP BY 1, 2, 3
"""


def rental_audit(rental: DataFrame, inventory: DataFrame, renters: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per current rental and contradiction with the other records.

    ``unknown_copy``, ``unknown_renter`` (or none), ``unknown_employee``;
    ``wrong_store``: copy and employee belong to different stores;
    ``returned_too_early``: before it went out; ``copy_already_out``: an earlier
    rental of the copy was returned only later; ``return_missing``: not returned
    although the copy went out again.  Rentals of a copy are ordered by time,
    then id."""
    rentals = current_rentals(rental)
    # One row per rented copy: its store, if it is known, and its last rental.
    copies = (rentals.groupBy("inventory_id").agg(F.max(F.struct("rental_ts", "rental_id")).alias("last"))
              .join(inventory.select("inventory_id", F.col("store_id").alias("copy_store")), "inventory_id", "left"))
    known = renters.select("customer_id", F.lit(True).alias("known_renter"))
    employees = staff.select("staff_id", F.col("store_id").alias("staff_store"))
    rows = (_with_earlier_return(rentals).join(copies, "inventory_id").join(known, "customer_id", "left")
            .join(broadcast_fixed(employees), "staff_id", "left"))
    findings = {
        "unknown_copy": F.col("copy_store").isNull(),
        "unknown_renter": F.col("known_renter").isNull(),
        "unknown_employee": F.col("staff_store").isNull(),
        "wrong_store": F.col("copy_store") != F.col("staff_store"),
        "returned_too_early": F.col("return_ts") < F.col("rental_ts"),
        "copy_already_out": F.col("earlier_return") > F.col("rental_ts"),
        "return_missing": F.col("return_ts").isNull() & (F.col("last.rental_id") != F.col("rental_id")),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in findings.items()]))
    return rows.select("rental_id", F.explode(found).alias("finding"), "inventory_id")


RENTAL_AUDIT_SQL = "WITH " + _CURRENT_RENTALS_SQL + """,
r AS (SELECT *, max(return_ts) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
             lead(rental_id) OVER w AS later
      FROM current_rentals WINDOW w AS (PARTITION BY inventory_id ORDER BY rental_ts, rental_id)),
x AS (SELECT r.*, i.store_id AS copy_store, s.store_id AS staff_store, c.customer_id AS renter
      FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
      LEFT JOIN staff s ON s.staff_id = r.staff_id LEFT JOIN renters c ON c.customer_id = r.customer_id)
SELECT rental_id, 'unknown_copy' AS finding, inventory_id FROM x WHERE copy_store IS NULL
UNION ALL SELECT rental_id, 'unknown_renter', inventory_id FROM x WHERE renter IS NULL
UNION ALL SELECT rental_id, 'unknown_employee', inventory_id FROM x WHERE staff_store IS NULL
UNION ALL SELECT rental_id, 'wrong_store', inventory_id FROM x WHERE copy_store <> staff_store
UNION ALL SELECT rental_id, 'returned_too_early', inventory_id FROM x WHERE return_ts < rental_ts
UNION ALL SELECT rental_id, 'copy_already_out', inventory_id FROM x WHERE earlier > rental_ts
UNION ALL SELECT rental_id, 'return_missing', inventory_id FROM x WHERE return_ts IS NULL AND later IS NOT NULL
"""


def film_stockouts_job(spark: SparkSession, root: str) -> DataFrame:
    return film_stockouts(*read_tables(spark, root, "rental", "inventory"))


def rental_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_audit(*read_tables(spark, root, "rental", "inventory", "renters", "staff"))
