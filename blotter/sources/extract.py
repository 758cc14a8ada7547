"""Read the tables of an incident extract stored as Parquet, one file or
folder per table under a common root (``{root}/{table}.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One extract table; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
