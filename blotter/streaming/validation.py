"""Streaming validation of extract files as they land.

Each arriving row is judged alone by the per-row load rules, so the stream
needs no state: rows are labelled in a narrow projection and written by
Spark's file sink, partitioned by outcome ('good' rows form the table, the
other partitions the quarantine with the reason). The file sink commits each
micro-batch in its own log next to the checkpoint, so a stop and restart
neither loses nor repeats a row; readers of the output folder see only
committed files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.catalog import EXTRACT, Catalog
from blotter.operators.rules import label_rows


def validation_stream(spark: SparkSession, table: str, landing: str, schema: T.StructType,
                      output: str, checkpoint: str, catalog: Catalog = EXTRACT,
                      max_files_per_trigger: int | None = None):
    """Start a stream that labels rows of ``table`` arriving as Parquet files
    in ``landing`` and appends them to ``output`` by outcome. Runs until the
    files present are processed (``availableNow``); call again to resume."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labelled = label_rows(reader.parquet(landing), catalog[table])
    return (labelled.writeStream.format("parquet").partitionBy("outcome")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start(output))


def run_validation(spark: SparkSession, landing_root: str, out_root: str, schemas: dict[str, T.StructType],
                   catalog: Catalog = EXTRACT, max_files_per_trigger: int | None = None) -> None:
    """Process every file that has landed for each table, resuming from the
    tables' checkpoints."""
    for table, schema in schemas.items():
        q = validation_stream(spark, table, os.path.join(landing_root, table), schema,
                              os.path.join(out_root, "tables", table),
                              os.path.join(out_root, "checkpoints", table), catalog,
                              max_files_per_trigger)
        q.awaitTermination()


def validation_counts(spark: SparkSession, out_root: str, tables) -> DataFrame:
    """(table_name, outcome, n_rows) over everything committed so far."""
    parts = []
    for t in tables:
        out = spark.read.parquet(os.path.join(out_root, "tables", t))
        parts.append(out.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(t).alias("table_name"), "outcome", "n_rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
