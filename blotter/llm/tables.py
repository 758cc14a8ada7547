"""Reading and staging tables for the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import blotter
from blotter.session import fresh_dir

_shipped: set[str] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read finished files: a lost executor costs them a re-read,
    never a recomputation of everything before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, which may not have it installed."""
    context = spark.sparkContext
    folder = os.path.dirname(os.path.abspath(blotter.__file__))
    if context.applicationId not in _shipped and os.path.isdir(folder):
        archive = os.path.join(tempfile.mkdtemp(prefix="blotter-package-"), "blotter")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), "blotter"))
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for functions of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
