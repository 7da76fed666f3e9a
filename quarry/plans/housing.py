"""Housing-survey analyses.

Input: ``survey_lines(file_name, line_no, line)``, the lines of survey text
files.  The survey changes its column layout between vintages, so the year
found in a file's name picks where six fields sit on each line.  Parsing,
validation and scoring are one narrow stage of column expressions (no Python
per row); the summaries are a single aggregation over region, location class
and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import floor_below, round_half_up
from quarry.functions.text import clean_split, recode_contains
from quarry.session import fresh_path
from quarry.sources.files import publish_keyed_text, save_table, write_parquet
from quarry.sources.tables import read_table

# Years recognised in survey file names, in the order they are looked for:
# the first one found in the name wins, so a name holding 2003 and 2013 is
# read as 2013.
VINTAGE_PRECEDENCE = (2013, 2003, 2005, 2007, 2009, 2011)

# Zero-based positions of (age, region, persons, income, location, tenure)
# in each vintage's comma-separated layout; 2007 reuses the 2005 layout.
LAYOUTS = {
    2003: (1, 3, 12, 26, 75, 79),
    2005: (1, 4, 3, 32, 75, 79),
    2007: (1, 4, 3, 32, 75, 79),
    2009: (1, 4, 3, 33, 76, 80),
    2011: (1, 3, 10, 32, 75, 79),
    2013: (1, 3, 20, 32, 75, 79),
}
FIELDS = ("age", "region", "persons", "income", "location", "tenure")

# Age code marking an invalid record; such lines are dropped before any other
# field is looked at.
INVALID_AGE = -9

HOUSEHOLD_COLUMNS = ["file_name", "line_no", "year", "region", "location", "rating", "income"]
CELL = ["region", "location", "year"]


def vintage_year(file_name: Column) -> Column:
    """Survey year of a file from its name, or null if it is not a survey
    file (``thads*.txt``) or names no known vintage."""
    year = F.lit(None).cast("int")
    for y in reversed(VINTAGE_PRECEDENCE):
        year = F.when(file_name.contains(str(y)), F.lit(y)).otherwise(year)
    survey = file_name.startswith("thads") & file_name.endswith(".txt")
    return F.when(survey, year)


def survey_file_inventory(survey_lines: DataFrame) -> DataFrame:
    """One row per file: whether it is read, under which year, and its lines."""
    return (survey_lines.groupBy("file_name").agg(F.count("*").alias("lines"))
            .select("file_name", vintage_year(F.col("file_name")).isNotNull().alias("accepted"),
                    vintage_year(F.col("file_name")).alias("year"), "lines"))


def _layout_lookup(year: Column) -> Column:
    """The layout of a vintage as a struct of field positions, looked up in
    a literal map keyed by year (one lookup per line instead of a chain of
    comparisons per field)."""
    layouts = F.create_map(*[part for y, layout in LAYOUTS.items() for part in (
        F.lit(y), F.struct(*[F.lit(p).alias(n) for n, p in zip(FIELDS, layout)]))])
    return layouts[year]


def parse_survey_lines(survey_lines: DataFrame) -> DataFrame:
    """Lines of accepted files with their six raw fields picked by layout.

    Adds ``year`` and the string fields ``age_s`` .. ``tenure_s``; a field
    whose position is beyond the end of the line is null.  The year, the
    cleaned and split line, and the layout are each computed once per line:
    the split fields come out of a generator (one array per line), so later
    filters on the fields cannot be pushed below it and re-run the regular
    expression once per reference."""
    lines = (survey_lines.select("*", vintage_year(F.col("file_name")).alias("year"))
             .where(F.col("year").isNotNull()))
    split = lines.select("file_name", "line_no", "line", "year",
                         F.explode(F.array(clean_split(F.col("line")))).alias("_fields"),
                         _layout_lookup(F.col("year")).alias("_layout"))
    picked = [F.get(F.col("_fields"), F.col(f"_layout.{name}")).alias(f"{name}_s")
              for name in FIELDS]
    return split.select("file_name", "line_no", "line", "year", *picked)


NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,2})?\s*$"


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "*",
        F.col("age_s").try_cast("int").alias("_age"),
        F.col("region_s").try_cast("int").alias("_region"),
        F.col("persons_s").try_cast("int").alias("_persons"),
        # A cast alone would take "NaN", "Infinity" and "5d" for numbers.
        F.when(F.col("income_s").rlike(NUMBER), F.col("income_s").try_cast("double")).alias("_income"))


def _malformed(typed: DataFrame) -> Column:
    missing = [F.col(f"{name}_s").isNull() for name in FIELDS]
    bad = missing + [F.col(c).isNull() for c in ("_age", "_region", "_persons", "_income")]
    out = bad[0]
    for b in bad[1:]:
        out = out | b
    return out


def rate_households(survey_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split survey lines into rated households and the quarantine.

    Households carry ``file_name, line_no, year, region, location, rating,
    income``, an ``owner`` flag and ``persons`` (floored at 0).  Lines whose age is the invalid code are
    dropped; other lines with a missing field or a field that is not a number
    (headers, short, empty lines) go to the quarantine with their file name,
    line number, text and reason."""
    typed = _typed(parse_survey_lines(survey_lines))
    kept = typed.where(~F.coalesce(F.col("_age") == INVALID_AGE, F.lit(False)))
    malformed = _malformed(kept)
    owner = F.coalesce(F.lower(F.col("tenure_s")).contains("own"), F.lit(False))
    persons = floor_below(F.col("_persons"), 1, 0)
    households = kept.where(~malformed).select(
        "file_name", "line_no", F.col("year").cast("int").alias("year"),
        F.col("_region").alias("region"),
        recode_contains(F.col("location_s"), "-5", "Suburban", "City").alias("location"),
        ((F.col("_age") % 10) + persons + F.when(owner, 1).otherwise(2))
        .cast("double").alias("rating"),
        floor_below(F.col("_income"), 0, 0.0).cast("double").alias("income"),
        owner.alias("owner"),
        persons.cast("int").alias("persons"))
    quarantine = kept.where(malformed).select(
        "file_name", "line_no", "year", "line",
        F.when(F.col("line") == "", F.lit("empty line"))
         .when(F.col("tenure_s").isNull(), F.lit("short line"))
         .otherwise(F.lit("field is not a number")).alias("reason"))
    return households, quarantine


def household_ratings(survey_lines: DataFrame) -> DataFrame:
    """Rated households, one row per kept line."""
    households, _ = rate_households(survey_lines)
    return households.select(*HOUSEHOLD_COLUMNS)


def _summary(households: DataFrame) -> DataFrame:
    positive = F.col("rating") > 0
    return (households.groupBy(*CELL)
            .agg(F.count("*").alias("households"),
                 F.sum(F.when(positive, F.col("rating"))).alias("_rating_sum"),
                 F.avg(F.when(positive, F.col("income"))).alias("avg_income"))
            .select(*CELL, "households",
                    (F.col("_rating_sum") / F.col("households")).alias("avg_rating"),
                    "avg_income"))


def housing_summary(survey_lines: DataFrame) -> DataFrame:
    """Households, mean rating and mean income per region, location class and
    year, in key order.  The rating sums positive ratings over all households
    of the cell; the income averages households with a positive rating."""
    return _summary(household_ratings(survey_lines)).orderBy(*CELL)


def summary_lines(summary: DataFrame) -> tuple[Column, Column]:
    """Key and value text of a summary row: ``region, location, year`` and
    ``households,rating,income`` with 4 and 2 decimals, halves up, and an
    empty field for a null measure."""
    def fixed(col: Column, digits: int) -> Column:
        return F.when(col.isNull(), F.lit("")).otherwise(
            F.format_string(f"%.{digits}f", round_half_up(col, digits)))
    key = F.concat_ws(", ", F.col("region").cast("string"), F.col("location"),
                      F.col("year").cast("string"))
    value = F.concat_ws(",", F.col("households").cast("string"),
                        fixed(F.col("avg_rating"), 4), fixed(F.col("avg_income"), 2))
    return key, value


def housing_rating_index(survey_lines: DataFrame) -> DataFrame:
    """The rating on the published scale: the mean rating divided again by
    the number of households (4 decimals, halves up), and that value times
    10^4, for comparison with figures reported on that scale."""
    published = round_half_up(F.col("avg_rating") / F.col("households"), 4)
    return (housing_summary(survey_lines)
            .select(*CELL, published.alias("published_rating"))
            .withColumn("rating_index", F.col("published_rating") * 10000))


def housing_earner_income(survey_lines: DataFrame) -> DataFrame:
    """Per cell: households with a positive income and their mean income."""
    earning = F.col("income") > 0
    return (household_ratings(survey_lines).groupBy(*CELL)
            .agg(F.count_if(earning).alias("earners"),
                 F.avg(F.when(earning, F.col("income"))).alias("avg_income")))


def housing_year_snapshot(survey_lines: DataFrame, year: int = 2013) -> DataFrame:
    """The sub-regions of one year with their summary measures.  The year
    test is on a grouping key, so it is applied to the lines before parsing."""
    return (housing_summary(survey_lines).where(F.col("year") == year)
            .select("region", "location", "households", "avg_rating", "avg_income")
            .orderBy("region", "location"))


def housing_income_gap(survey_lines: DataFrame, year: int = 2013) -> DataFrame:
    """City and suburban mean income per region in one year, and their gap."""
    cells = housing_summary(survey_lines).where(F.col("year") == year)
    wide = (cells.groupBy("region").pivot("location", ["City", "Suburban"])
            .agg(F.first("avg_income")))
    return (wide.select("region", F.col("City").alias("city_income"),
                        F.col("Suburban").alias("suburban_income"))
            .withColumn("gap", F.col("city_income") - F.col("suburban_income"))
            .orderBy("region"))


def housing_trend(survey_lines: DataFrame) -> DataFrame:
    """Summary rows with each sub-region's peak income year (ties to the
    later year; null when every income is null)."""
    summary = housing_summary(survey_lines)
    known = F.when(F.col("avg_income").isNotNull(), F.struct("avg_income", "year"))
    peak = F.max(known).over(Window.partitionBy("region", "location"))
    return (summary.withColumn("peak_year", peak["year"])
            .select(*CELL, "households", "avg_rating", "avg_income", "peak_year")
            .orderBy(*CELL))


def rating_income_correlation(survey_lines: DataFrame) -> DataFrame:
    """Pearson correlation of mean rating and mean income over summary cells
    (null below two cells or when either measure is constant)."""
    cells = housing_summary(survey_lines).where(
        F.col("avg_rating").isNotNull() & F.col("avg_income").isNotNull())
    x, y = F.col("avg_rating"), F.col("avg_income")
    return cells.agg(
        F.count("*").alias("cells"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        .alias("correlation"))


def housing_tenure_share(survey_lines: DataFrame) -> DataFrame:
    """Households, owners and owner share per cell."""
    households, _ = rate_households(survey_lines)
    return (households.groupBy(*CELL)
            .agg(F.count("*").alias("households"),
                 F.count_if(F.col("owner")).alias("owners"))
            .withColumn("owner_share", F.col("owners") / F.col("households")))


# Household-size bands: (largest size in the band, label); the last is open.
PERSONS_BANDS = ((0, "none"), (1, "1"), (2, "2"), (4, "3-4"), (None, "5+"))


def housing_persons_distribution(survey_lines: DataFrame) -> DataFrame:
    """Households per region, survey year and household-size band (persons
    after flooring), with the band's mean income."""
    households, _ = rate_households(survey_lines)
    band = None
    for top, label in PERSONS_BANDS:
        if top is None:
            band = band.otherwise(F.lit(label))
        elif band is None:
            band = F.when(F.col("persons") <= top, F.lit(label))
        else:
            band = band.when(F.col("persons") <= top, F.lit(label))
    return (households.groupBy("region", "year", band.alias("persons_band"))
            .agg(F.count("*").alias("households"), F.avg("income").alias("avg_income")))


def household_income_linear_fit(survey_lines: DataFrame) -> DataFrame:
    """Per year, ordinary least squares of income on rating: slope,
    intercept and coefficient of determination, from one aggregation."""
    y, x = F.col("income"), F.col("rating")
    return (household_ratings(survey_lines).groupBy("year")
            .agg(F.count("*").alias("households"),
                 F.regr_slope(y, x).alias("slope"),
                 F.regr_intercept(y, x).alias("intercept"),
                 F.regr_r2(y, x).alias("r2")))


def approx_household_income_quantiles(survey_lines: DataFrame,
                                      accuracy: int = 10000) -> DataFrame:
    """Exact households and approximate income quartiles per region and year,
    from mergeable quantile summaries (rank error about n / accuracy)."""
    q = F.percentile_approx("income", [0.25, 0.5, 0.75], accuracy)
    return (household_ratings(survey_lines).groupBy("region", "year")
            .agg(F.count("*").alias("households"), q.alias("_q"))
            .select("region", "year", "households", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


# --------------------------------------------------------------------------
# Equivalent SQL, run against the same tables by the tests
# --------------------------------------------------------------------------

_YEAR_SQL = ("CASE WHEN file_name LIKE 'thads%' AND file_name LIKE '%.txt' THEN "
             "CASE WHEN contains(file_name, '2013') THEN 2013 "
             "WHEN contains(file_name, '2003') THEN 2003 "
             "WHEN contains(file_name, '2005') THEN 2005 "
             "WHEN contains(file_name, '2007') THEN 2007 "
             "WHEN contains(file_name, '2009') THEN 2009 "
             "WHEN contains(file_name, '2011') THEN 2011 END END")


def _pos_sql(i: int) -> str:
    arms = " ".join(f"WHEN {y} THEN {p[i] + 1}" for y, p in LAYOUTS.items())
    return f"CASE year {arms} END"


_HOUSEHOLDS_SQL = f"""
acc AS (SELECT file_name, line_no, line, ({_YEAR_SQL})::INTEGER AS year FROM survey_lines
        WHERE ({_YEAR_SQL}) IS NOT NULL),
f AS (SELECT *, string_split(regexp_replace(line, '[''"\\s]', '', 'g'), ',') AS fs FROM acc),
p AS (SELECT file_name, line_no, year,
             CASE WHEN {_pos_sql(0)} <= len(fs) THEN fs[{_pos_sql(0)}] END AS age_s,
             CASE WHEN {_pos_sql(1)} <= len(fs) THEN fs[{_pos_sql(1)}] END AS region_s,
             CASE WHEN {_pos_sql(2)} <= len(fs) THEN fs[{_pos_sql(2)}] END AS persons_s,
             CASE WHEN {_pos_sql(3)} <= len(fs) THEN fs[{_pos_sql(3)}] END AS income_s,
             CASE WHEN {_pos_sql(4)} <= len(fs) THEN fs[{_pos_sql(4)}] END AS location_s,
             CASE WHEN {_pos_sql(5)} <= len(fs) THEN fs[{_pos_sql(5)}] END AS tenure_s
      FROM f),
t AS (SELECT *, TRY_CAST(age_s AS INTEGER) AS age, TRY_CAST(region_s AS INTEGER) AS region,
             TRY_CAST(persons_s AS INTEGER) AS persons, TRY_CAST(income_s AS DOUBLE) AS inc
      FROM p),
households AS (
  SELECT file_name, line_no, year, region,
         CASE WHEN contains(location_s, '-5') THEN 'Suburban' ELSE 'City' END AS location,
         (age % 10 + CASE WHEN persons < 1 THEN 0 ELSE persons END
          + CASE WHEN contains(lower(tenure_s), 'own') THEN 1 ELSE 2 END)::DOUBLE AS rating,
         CASE WHEN inc < 0 THEN 0.0 ELSE inc END AS income,
         contains(lower(tenure_s), 'own') AS owner, persons
  FROM t
  WHERE coalesce(age <> -9, TRUE)
    AND age_s IS NOT NULL AND region_s IS NOT NULL AND persons_s IS NOT NULL
    AND income_s IS NOT NULL AND location_s IS NOT NULL AND tenure_s IS NOT NULL
    AND age IS NOT NULL AND region IS NOT NULL AND persons IS NOT NULL AND inc IS NOT NULL)
"""

_SUMMARY_SQL = _HOUSEHOLDS_SQL + """,
summary AS (
  SELECT region, location, year, count(*) AS households,
         sum(rating) FILTER (WHERE rating > 0) / count(*) AS avg_rating,
         avg(income) FILTER (WHERE rating > 0) AS avg_income
  FROM households GROUP BY 1, 2, 3)
"""

SURVEY_FILE_INVENTORY_SQL = f"""
SELECT file_name, ({_YEAR_SQL}) IS NOT NULL AS accepted, ({_YEAR_SQL})::INTEGER AS year,
       count(*) AS lines
FROM survey_lines GROUP BY file_name
"""

HOUSEHOLD_RATINGS_SQL = "WITH " + _HOUSEHOLDS_SQL + """
SELECT file_name, line_no, year, region, location, rating, income FROM households
"""

HOUSING_SUMMARY_SQL = "WITH " + _SUMMARY_SQL + "SELECT * FROM summary ORDER BY 1, 2, 3"

HOUSING_RATING_INDEX_SQL = "WITH " + _SUMMARY_SQL + """
SELECT region, location, year,
       round((avg_rating / households)::DECIMAL(38, 18), 4)::DOUBLE AS published_rating,
       round((avg_rating / households)::DECIMAL(38, 18), 4)::DOUBLE * 10000 AS rating_index
FROM summary
"""

HOUSING_EARNER_INCOME_SQL = "WITH " + _HOUSEHOLDS_SQL + """
SELECT region, location, year, count(*) FILTER (WHERE income > 0) AS earners,
       avg(income) FILTER (WHERE income > 0) AS avg_income
FROM households GROUP BY 1, 2, 3
"""

HOUSING_YEAR_SNAPSHOT_SQL = "WITH " + _SUMMARY_SQL + """
SELECT region, location, households, avg_rating, avg_income FROM summary
WHERE year = 2013 ORDER BY region, location
"""

HOUSING_INCOME_GAP_SQL = "WITH " + _SUMMARY_SQL + """
SELECT region, max(avg_income) FILTER (WHERE location = 'City') AS city_income,
       max(avg_income) FILTER (WHERE location = 'Suburban') AS suburban_income,
       max(avg_income) FILTER (WHERE location = 'City')
         - max(avg_income) FILTER (WHERE location = 'Suburban') AS gap
FROM summary WHERE year = 2013 GROUP BY region ORDER BY region
"""

HOUSING_TREND_SQL = "WITH " + _SUMMARY_SQL + """,
peaks AS (SELECT region, location, arg_max(year, (avg_income, year)) AS peak_year
          FROM summary WHERE avg_income IS NOT NULL GROUP BY 1, 2)
SELECT s.region, s.location, s.year, s.households, s.avg_rating, s.avg_income, p.peak_year
FROM summary s LEFT JOIN peaks p ON p.region = s.region AND p.location = s.location
ORDER BY 1, 2, 3
"""

RATING_INCOME_CORRELATION_SQL = "WITH " + _SUMMARY_SQL + """
SELECT count(*) AS cells,
       CASE WHEN stddev_samp(avg_rating) * stddev_samp(avg_income) = 0 THEN NULL
            ELSE covar_samp(avg_rating, avg_income)
                 / (stddev_samp(avg_rating) * stddev_samp(avg_income)) END AS correlation
FROM summary WHERE avg_rating IS NOT NULL AND avg_income IS NOT NULL
"""

HOUSING_TENURE_SHARE_SQL = "WITH " + _HOUSEHOLDS_SQL + """
SELECT region, location, year, count(*) AS households,
       count(*) FILTER (WHERE owner) AS owners,
       (count(*) FILTER (WHERE owner))::DOUBLE / count(*) AS owner_share
FROM households GROUP BY 1, 2, 3
"""

HOUSING_PERSONS_DISTRIBUTION_SQL = "WITH " + _HOUSEHOLDS_SQL + """
SELECT region, year,
       CASE WHEN greatest(persons, 0) <= 0 THEN 'none' WHEN persons <= 1 THEN '1'
            WHEN persons <= 2 THEN '2' WHEN persons <= 4 THEN '3-4' ELSE '5+' END
         AS persons_band,
       count(*) AS households, avg(income) AS avg_income
FROM households GROUP BY 1, 2, 3
"""

HOUSEHOLD_INCOME_LINEAR_FIT_SQL = "WITH " + _HOUSEHOLDS_SQL + """
SELECT year, count(*) AS households, regr_slope(income, rating) AS slope,
       regr_intercept(income, rating) AS intercept, regr_r2(income, rating) AS r2
FROM households GROUP BY year
"""


# --------------------------------------------------------------------------
# Table entry points
# --------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_lines")


def survey_file_inventory_job(spark, root):
    return survey_file_inventory(_lines(spark, root))


def household_ratings_job(spark: SparkSession, root: str, table: str = "household_ratings",
                          quarantine_path: str | None = None) -> DataFrame:
    """Rate every accepted survey line, save the households as the catalog
    table ``table`` partitioned by year (replacing an earlier one), write the
    malformed lines to ``quarantine_path`` (a new folder by default), and
    return the households as saved."""
    households, quarantine = rate_households(_lines(spark, root))
    write_parquet(quarantine, quarantine_path or fresh_path(spark, "household_quarantine"))
    saved = save_table(households.select(*HOUSEHOLD_COLUMNS), table, partition_by=["year"])
    return saved.select(*[F.col(c).cast("int") if c == "year" else F.col(c)
                          for c in HOUSEHOLD_COLUMNS])


def publish_summary(summary: DataFrame, report: str) -> DataFrame:
    """Write the summary as ``key<TAB>value`` lines in key order and publish
    them as ``report``, replacing an earlier report of that name."""
    return publish_keyed_text(summary, *summary_lines(summary), report, order=[F.col(c) for c in CELL])


def housing_summary_job(spark: SparkSession, root: str, report: str = "housing_summary_text") -> DataFrame:
    """The summary, also published as the text report ``report``."""
    summary = _summary(household_ratings(_lines(spark, root)))
    publish_summary(summary, report)
    return summary.orderBy(*CELL)


def housing_rating_index_job(spark, root):
    return housing_rating_index(_lines(spark, root))


def housing_earner_income_job(spark, root):
    return housing_earner_income(_lines(spark, root))


def housing_year_snapshot_job(spark, root, year=2013):
    return housing_year_snapshot(_lines(spark, root), year)


def housing_income_gap_job(spark, root, year=2013):
    return housing_income_gap(_lines(spark, root), year)


def housing_trend_job(spark, root):
    return housing_trend(_lines(spark, root))


def rating_income_correlation_job(spark, root):
    return rating_income_correlation(_lines(spark, root))


def housing_tenure_share_job(spark, root):
    return housing_tenure_share(_lines(spark, root))


def household_income_linear_fit_job(spark, root):
    return household_income_linear_fit(_lines(spark, root))


def approx_household_income_quantiles_job(spark, root):
    return approx_household_income_quantiles(_lines(spark, root))


def housing_persons_distribution_job(spark, root):
    return housing_persons_distribution(_lines(spark, root))
