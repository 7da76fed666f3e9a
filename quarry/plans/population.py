"""Population analyses over postal-code documents.

Input: ``places(zip_id, city, loc, pop, state)``, one document per postal code.
A city spans many postal codes and is identified by (state, name); the same
name in two states is two cities.  City names are compared after trimming
surrounding white space and upper-casing; null or blank names are ignored.

Every question is one or two aggregations whose partial step runs before the
shuffle, so the skewed state holding far more postal codes than the others
is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import aggregate_finalize, top_k
from quarry.session import fresh_path
from quarry.sources.files import read_json, save_table, write_parquet
from quarry.sources.schemas import PLACES
from quarry.sources.tables import read_table


def city_name(col: Column) -> Column:
    """Trimmed, upper-cased city name; null for null or blank names."""
    cleaned = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


# SQL form of ``city_name``, used by the equivalent SQL kept beside each query.
_CITY = "nullif(upper(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '')"


def _named(places: DataFrame) -> DataFrame:
    return places.withColumn("city", city_name(F.col("city")))


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def places_ingest(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate postal-code documents into the typed places table.

    Returns ``(table, quarantine)``: the table has one row per document with a
    city (trimmed, upper-cased) and coordinates split into ``lon``/``lat``
    (null when ``loc`` is missing, short or ``[0, 0]``); the quarantine holds
    the ``zip_id`` and raw city of documents without a usable city or state.
    """
    loc = F.col("loc")
    usable = (loc.isNotNull() & (F.size(loc) >= 2)
              & ~((F.get(loc, 0) == 0) & (F.get(loc, 1) == 0)))
    typed = places.select(
        "zip_id", "state", city_name(F.col("city")).alias("city"), "pop",
        F.when(usable, F.get(loc, 0)).alias("lon"),
        F.when(usable, F.get(loc, 1)).alias("lat"))
    good = F.col("city").isNotNull() & F.col("state").isNotNull()
    table = typed.where(good)
    quarantine = (places.select("zip_id", "state", F.col("city").alias("raw_city"),
                                city_name(F.col("city")).alias("city"))
                  .where(~(F.col("city").isNotNull() & F.col("state").isNotNull()))
                  .select("zip_id", "state", "raw_city",
                          F.lit("missing city or state").alias("reason")))
    return table, quarantine


PLACES_INGEST_SQL = f"""
SELECT zip_id, state, {_CITY} AS city, pop,
       CASE WHEN loc IS NULL OR len(loc) < 2 OR (loc[1] = 0 AND loc[2] = 0) THEN NULL
            ELSE loc[1] END AS lon,
       CASE WHEN loc IS NULL OR len(loc) < 2 OR (loc[1] = 0 AND loc[2] = 0) THEN NULL
            ELSE loc[2] END AS lat
FROM places WHERE {_CITY} IS NOT NULL AND state IS NOT NULL
"""


def places_ingest_job(spark: SparkSession, json_path: str, table: str = "places",
                      quarantine_path: str | None = None) -> DataFrame:
    """Read postal-code JSON documents with the declared schema, save the
    typed table as the catalog table ``table`` (replacing an earlier one),
    write the quarantine (to a new folder by default), and return the table
    as saved."""
    typed, quarantine = places_ingest(read_json(spark, json_path, PLACES))
    write_parquet(quarantine, quarantine_path or fresh_path(spark, "places_quarantine"))
    return save_table(typed, table)


# --------------------------------------------------------------------------
# Cities
# --------------------------------------------------------------------------

def city_count(places: DataFrame) -> DataFrame:
    """Number of distinct city names over all states (a name in several
    states counts once)."""
    return (_named(places).where(F.col("city").isNotNull())
            .agg(F.count_distinct("city").alias("city_count")))


CITY_COUNT_SQL = f"SELECT count(DISTINCT {_CITY}) AS city_count FROM places"


def approx_city_count(places: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``city_count``: one pass, fixed memory per
    task, sketches merged instead of shuffling the names."""
    return (_named(places).where(F.col("city").isNotNull())
            .agg(F.approx_count_distinct("city", rsd).cast("double")
                 .alias("city_count_estimate")))


def city_populations(places: DataFrame) -> DataFrame:
    """Total population of each (state, city), ordered by state then city."""
    return (_named(places).where(F.col("city").isNotNull())
            .groupBy("state", "city").agg(F.sum("pop").alias("pop_total"))
            .orderBy("state", "city"))


CITY_POPULATIONS_SQL = f"""
SELECT state, {_CITY} AS city, sum(pop) AS pop_total FROM places
WHERE {_CITY} IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def cities_in_population_range(places: DataFrame, state: str = "MA", lo: int = 1000,
                               hi: int = 2000) -> DataFrame:
    """Cities of ``state`` whose whole total lies in ``[lo, hi]``; every
    postal code counts toward its city's total before the range test."""
    return (_named(places).where((F.col("state") == state) & F.col("city").isNotNull())
            .groupBy("state", "city").agg(F.sum("pop").alias("pop_total"))
            .where(F.col("pop_total").between(lo, hi))
            .orderBy("city"))


CITIES_IN_POPULATION_RANGE_SQL = f"""
SELECT state, {_CITY} AS city, sum(pop) AS pop_total FROM places
WHERE state = 'MA' AND {_CITY} IS NOT NULL GROUP BY 1, 2
HAVING sum(pop) BETWEEN 1000 AND 2000 ORDER BY city
"""


def cities_from_zips_in_range(places: DataFrame, state: str = "MA", lo: int = 1000,
                              hi: int = 2000) -> DataFrame:
    """Per city of ``state``, the total of only the postal codes whose own
    population lies in ``[lo, hi]`` (the filter is pushed into the scan)."""
    return (_named(places)
            .where((F.col("state") == state) & F.col("pop").between(lo, hi)
                   & F.col("city").isNotNull())
            .groupBy("state", "city").agg(F.sum("pop").alias("pop_total"))
            .orderBy("city"))


CITIES_FROM_ZIPS_IN_RANGE_SQL = f"""
SELECT state, {_CITY} AS city, sum(pop) AS pop_total FROM places
WHERE state = 'MA' AND pop BETWEEN 1000 AND 2000 AND {_CITY} IS NOT NULL
GROUP BY 1, 2 ORDER BY city
"""


# --------------------------------------------------------------------------
# States
# --------------------------------------------------------------------------

def state_totals(places: DataFrame) -> DataFrame:
    """Per state: sorted distinct city names, their number, and the total
    population over all its postal codes (blank-city codes included).

    The first aggregation is on (state, city), so the list built per state
    holds each name once and the skewed state's postal codes are summed
    map-side before anything is collected."""
    per_city = (_named(places).groupBy("state", "city")
                .agg(F.sum("pop").alias("_pop")))
    return aggregate_finalize(
        per_city, keys={"state": F.col("state")},
        measures={"cities": F.array_sort(F.collect_list("city")),
                  "city_count": F.count("city"),
                  "pop_total": F.sum("_pop")}).orderBy("state")


STATE_TOTALS_SQL = f"""
SELECT state, list_sort(list(DISTINCT {_CITY}) FILTER (WHERE {_CITY} IS NOT NULL)) AS cities,
       count(DISTINCT {_CITY}) AS city_count, sum(pop) AS pop_total
FROM places GROUP BY state ORDER BY state
"""


def state_average_city_population(places: DataFrame) -> DataFrame:
    """``state_totals`` plus the total divided by the number of city names
    (not the mean over postal codes), computed as a finalize step on each
    state's aggregated row."""
    per_city = (_named(places).groupBy("state", "city")
                .agg(F.sum("pop").alias("_pop")))
    return aggregate_finalize(
        per_city, keys={"state": F.col("state")},
        measures={"cities": F.array_sort(F.collect_list("city")),
                  "city_count": F.count("city"),
                  "pop_total": F.sum("_pop")},
        finalize={"avg_pop": F.try_divide(F.col("pop_total").cast("double"),
                                          F.col("city_count"))}).orderBy("state")


STATE_AVERAGE_CITY_POPULATION_SQL = f"""
SELECT state, list_sort(list(DISTINCT {_CITY}) FILTER (WHERE {_CITY} IS NOT NULL)) AS cities,
       count(DISTINCT {_CITY}) AS city_count, sum(pop) AS pop_total,
       CASE WHEN count(DISTINCT {_CITY}) = 0 THEN NULL
            ELSE sum(pop)::DOUBLE / count(DISTINCT {_CITY}) END AS avg_pop
FROM places GROUP BY state ORDER BY state
"""


def least_populated_state(places: DataFrame) -> DataFrame:
    """The state with the smallest total population; null totals rank last,
    ties go to the state code that sorts first."""
    totals = places.groupBy("state").agg(F.sum("pop").alias("pop_total"))
    return top_k(totals, 1, F.col("pop_total").asc_nulls_last(), F.col("state").asc())


LEAST_POPULATED_STATE_SQL = """
SELECT state, sum(pop) AS pop_total FROM places GROUP BY state
ORDER BY pop_total ASC NULLS LAST, state LIMIT 1
"""


def state_population_centroids(places: DataFrame) -> DataFrame:
    """Population-weighted mean longitude and latitude per state over postal
    codes with usable coordinates and a positive population."""
    loc = F.col("loc")
    rows = places.where(loc.isNotNull() & (F.size(loc) == 2)
                        & ~((F.get(loc, 0) == 0) & (F.get(loc, 1) == 0))
                        & (F.col("pop") > 0))
    return (rows.groupBy("state")
            .agg((F.sum(F.col("pop") * F.get(loc, 0)) / F.sum("pop")).alias("lon"),
                 (F.sum(F.col("pop") * F.get(loc, 1)) / F.sum("pop")).alias("lat"),
                 F.sum("pop").alias("weighted_pop"),
                 F.count("*").alias("zip_count")))


STATE_POPULATION_CENTROIDS_SQL = """
SELECT state, sum(pop * loc[1]) / sum(pop) AS lon, sum(pop * loc[2]) / sum(pop) AS lat,
       sum(pop) AS weighted_pop, count(*) AS zip_count
FROM places
WHERE loc IS NOT NULL AND len(loc) = 2 AND NOT (loc[1] = 0 AND loc[2] = 0) AND pop > 0
GROUP BY state
"""


def cities_in_many_states(places: DataFrame) -> DataFrame:
    """City names found in two or more states, with those states sorted;
    most widespread first, then by name."""
    pairs = (_named(places).where(F.col("city").isNotNull())
             .select("city", "state").distinct())
    return (pairs.groupBy("city")
            .agg(F.count("*").alias("state_count"),
                 F.array_sort(F.collect_list("state")).alias("states"))
            .where(F.col("state_count") >= 2)
            .orderBy(F.col("state_count").desc(), F.col("city").asc()))


CITIES_IN_MANY_STATES_SQL = f"""
SELECT city, count(*) AS state_count, list_sort(list(state)) AS states
FROM (SELECT DISTINCT {_CITY} AS city, state FROM places WHERE {_CITY} IS NOT NULL)
GROUP BY city HAVING count(*) >= 2 ORDER BY state_count DESC, city
"""


# Population bands for city sizes: upper bounds (exclusive) and labels.
CITY_SIZE_BANDS = ((1000, "under 1,000"), (10000, "1,000 to 9,999"), (None, "10,000 and over"))


def state_city_size_distribution(places: DataFrame) -> DataFrame:
    """Per state and population band: the number of cities (state, name)
    whose total population falls in the band, and their combined population.
    Cities whose population is entirely unknown fall in band ``unknown``."""
    totals = (_named(places).where(F.col("city").isNotNull())
              .groupBy("state", "city").agg(F.sum("pop").alias("pop_total")))
    band = F.when(F.col("pop_total").isNull(), F.lit("unknown"))
    for bound, label in CITY_SIZE_BANDS:
        band = band.when(F.col("pop_total") < bound, F.lit(label)) if bound else \
            band.otherwise(F.lit(label))
    return (totals.groupBy("state", band.alias("band"))
            .agg(F.count("*").alias("cities"), F.sum("pop_total").alias("pop_total")))


STATE_CITY_SIZE_DISTRIBUTION_SQL = f"""
WITH t AS (SELECT state, {_CITY} AS city, sum(pop) AS pop_total FROM places
           WHERE {_CITY} IS NOT NULL GROUP BY 1, 2)
SELECT state, CASE WHEN pop_total IS NULL THEN 'unknown'
                   WHEN pop_total < 1000 THEN 'under 1,000'
                   WHEN pop_total < 10000 THEN '1,000 to 9,999'
                   ELSE '10,000 and over' END AS band,
       count(*) AS cities, sum(pop_total) AS pop_total
FROM t GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Table entry points
# --------------------------------------------------------------------------

def _places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "places")


def city_count_job(spark, root):
    return city_count(_places(spark, root))


def approx_city_count_job(spark, root):
    return approx_city_count(_places(spark, root))


def city_populations_job(spark, root, table="city_populations"):
    """Compute and save as a catalog table (replacing an earlier one)."""
    return save_table(city_populations(_places(spark, root)), table).orderBy("state", "city")


def cities_in_population_range_job(spark, root, state="MA", lo=1000, hi=2000):
    return cities_in_population_range(_places(spark, root), state, lo, hi)


def cities_from_zips_in_range_job(spark, root, state="MA", lo=1000, hi=2000):
    return cities_from_zips_in_range(_places(spark, root), state, lo, hi)


def state_totals_job(spark, root, table="state_totals"):
    return save_table(state_totals(_places(spark, root)), table).orderBy("state")


def state_average_city_population_job(spark, root, table="state_average_city_population"):
    return save_table(state_average_city_population(_places(spark, root)), table).orderBy("state")


def least_populated_state_job(spark, root):
    return least_populated_state(_places(spark, root))


def state_population_centroids_job(spark, root):
    return state_population_centroids(_places(spark, root))


def cities_in_many_states_job(spark, root):
    return cities_in_many_states(_places(spark, root))


def state_city_size_distribution_job(spark, root):
    return state_city_size_distribution(_places(spark, root))
