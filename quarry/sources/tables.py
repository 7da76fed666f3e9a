"""Parquet table access by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    Column pruning and filters applied later by the caller are pushed into the
    Parquet scan by the optimizer.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table chosen at run time by its (optionally qualified) name.

    The name is bound as a parameter of ``IDENTIFIER``, never pasted into
    the SQL text, so a name cannot smuggle in other SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})
