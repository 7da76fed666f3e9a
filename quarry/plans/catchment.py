"""How many people live around a place: distance joins on a grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.population import _CITY, city_name
from quarry.sources.tables import read_table

EARTH_KM = 6371.0


def located(places: DataFrame) -> DataFrame:
    """Inhabited postal codes with coordinates: state, city, pop, lon, lat."""
    lon, lat = F.get("loc", F.lit(0)), F.get("loc", F.lit(1))
    return (places.where((F.col("pop") > 0) & lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0)))
            .select("state", city_name(F.col("city")).alias("city"), "pop", lon.alias("lon"), lat.alias("lat")))


def city_centres(codes: DataFrame) -> DataFrame:
    """Centre of every named city, weighted by population."""
    def mean(name: str) -> Column:
        return (F.sum(F.col("pop") * F.col(name)) / F.sum("pop")).alias(name)
    return codes.where(F.col("city").isNotNull()).groupBy("state", "city").agg(mean("lon"), mean("lat"))


def distance_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    a = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
         + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


class Grid:
    """Cells that are about ``radius_km`` high and wide, in bands of latitude.

    Bands nearer to a pole have fewer columns, down to a single one, and columns
    go round the globe, so neighbours across the 180th meridian meet."""

    def __init__(self, radius_km: float) -> None:
        self.height = min(90.0, math.degrees(radius_km / EARTH_KM) * 1.000001)

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.height)

    def columns(self, band: Column) -> Column:
        """Number of columns of a band, none narrower than the radius."""
        far = F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90))
        return F.greatest(F.lit(1), F.floor(360 / self.height * F.cos(F.radians(F.least(far, F.lit(90.0))))))

    def column(self, lon: Column, band: Column) -> Column:
        return F.floor(F.pmod(lon + 180, F.lit(360.0)) / 360 * self.columns(band))

    def near(self, points: DataFrame) -> DataFrame:
        """``points`` once per cell that may hold others within the radius."""
        reach = math.sin(math.radians(self.height))
        # Beyond this share the circle holds a pole, and all longitudes are near.
        share = reach / F.greatest(F.cos(F.radians("lat")), F.lit(1e-9))
        width = F.when(F.abs("lat") + self.height >= 90, 360.0).otherwise(F.degrees(F.asin(F.least(share, F.lit(1.0)))))
        home = self.band(F.col("lat"))
        rows = points.withColumn("_width", width).withColumn("band", F.explode(F.sequence(home - 1, home + 1)))
        columns = self.columns(F.col("band"))
        first = F.floor((F.col("lon") + 180 - F.col("_width")) / 360 * columns)
        last = F.floor((F.col("lon") + 180 + F.col("_width")) / 360 * columns)
        cells = F.sequence(first, F.least(last, first + columns - 1))
        return (rows.withColumn("_cells", F.array_distinct(F.transform(cells, lambda c: F.pmod(c, columns))))
                .withColumn("cell", F.explode("_cells")).drop("_width", "_cells"))


def city_catchment_population(places: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """People and postal codes within ``radius_km`` of each city's centre, of
    whatever city or state.

    Postal codes at one point are added up first.  Each point lies in one cell
    of a grid and each city looks into the few cells around it, so the join is
    on equal cells; adaptive execution splits crowded ones."""
    codes, grid = located(places), Grid(radius_km)
    points = (codes.groupBy("lon", "lat").agg(F.sum("pop").alias("pop"), F.count("*").alias("zips"))
              .withColumn("band", grid.band(F.col("lat"))).withColumn("cell", grid.column(F.col("lon"), F.col("band")))
              .withColumnsRenamed({"lon": "at_lon", "lat": "at_lat"}))
    cities = city_centres(codes)
    close = distance_km(F.col("lon"), F.col("lat"), F.col("at_lon"), F.col("at_lat")) <= radius_km
    found = (grid.near(cities).join(points, ["band", "cell"]).where(close)
             .groupBy("state", "city").agg(F.sum("pop").alias("catchment_pop"), F.sum("zips").alias("zip_count")))
    return (cities.join(found, ["state", "city"], "left")
            .select("state", "city", "lon", "lat", F.coalesce("catchment_pop", F.lit(0)).alias("catchment_pop"),
                    F.coalesce("zip_count", F.lit(0)).alias("zip_count")))


CITY_CATCHMENT_POPULATION_SQL = f"""
WITH codes AS (
  SELECT state, {_CITY} AS city, pop, loc[1] AS lon, loc[2] AS lat FROM places
  WHERE pop > 0 AND loc[1] IS NOT NULL AND loc[2] IS NOT NULL AND NOT (loc[1] = 0 AND loc[2] = 0)),
cities AS (SELECT state, city, sum(pop * lon) / sum(pop) AS lon, sum(pop * lat) / sum(pop) AS lat
           FROM codes WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT c.state, c.city, c.lon, c.lat, coalesce(sum(p.pop), 0)::BIGINT AS catchment_pop, count(p.pop) AS zip_count
FROM cities c LEFT JOIN codes p ON 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.lat - c.lat) / 2), 2)
  + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.lon) / 2), 2)))) <= 50
GROUP BY 1, 2, 3, 4
"""


def city_catchment_population_job(spark: SparkSession, root: str, radius_km: float = 50.0) -> DataFrame:
    return city_catchment_population(read_table(spark, root, "places"), radius_km)
