"""How unequally household income is spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.running import with_earlier
from quarry.plans.housing import _HOUSEHOLDS_SQL, household_ratings
from quarry.sources.tables import read_table

# Incomes are ranked within bands of this width, so no task ranks a whole region.
INCOME_BAND = 1000


def housing_income_inequality(survey_lines: DataFrame) -> DataFrame:
    """Households, Gini coefficient and income share of the best-earning tenth
    (rounded up) per region and year; both measures are null without income.

    Households with equal incomes are counted as one row first.  With b
    households below an income x that c households have, of n in all, these add
    c * (2b + c - n) * x to half the sum of all differences."""
    cell = ["region", "year"]
    incomes = household_ratings(survey_lines).groupBy(*cell, "income").agg(F.count("*").alias("c"))
    ranked = with_earlier(incomes, cell, F.floor(F.col("income") / INCOME_BAND), [F.col("income")], F.col("c"), "sum", "b")
    totals = incomes.groupBy(*cell).agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.col("income")).alias("total"))
    # Of these households, those among the last ceil(n / 10) in order of income.
    top = F.least(F.col("c"), F.greatest(F.lit(0), F.expr("b + c - n + (n + 9) div 10")))
    return (ranked.join(F.broadcast(totals), cell).groupBy(*cell, "n", "total")
            .agg(F.sum(F.col("c") * (2 * F.col("b") + F.col("c") - F.col("n")) * F.col("income")).alias("spread"),
                 F.sum(top * F.col("income")).alias("top"))
            .select(*cell, F.col("n").alias("households"),
                    F.when(F.col("total") > 0, F.col("spread") / F.col("n") / F.col("total")).alias("gini"),
                    F.when(F.col("total") > 0, F.col("top") / F.col("total")).alias("top_tenth_share")))


HOUSING_INCOME_INEQUALITY_SQL = "WITH " + _HOUSEHOLDS_SQL + """,
r AS (SELECT region, year, income, row_number() OVER (PARTITION BY region, year ORDER BY income) AS i,
             count(*) OVER (PARTITION BY region, year) AS n FROM households)
SELECT region, year, count(*) AS households,
       CASE WHEN sum(income) > 0 THEN sum((2 * i - n - 1) * income) / any_value(n) / sum(income) END AS gini,
       CASE WHEN sum(income) > 0 THEN coalesce(sum(income) FILTER (WHERE i > n - ceil(n / 10)), 0) / sum(income) END AS top_tenth_share
FROM r GROUP BY 1, 2
"""


def housing_income_inequality_job(spark: SparkSession, root: str) -> DataFrame:
    return housing_income_inequality(read_table(spark, root, "survey_lines"))
