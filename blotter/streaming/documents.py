"""Incident documents kept current from streams of incident and child rows.

The four growing tables (incident, offender, offense, weapon) arrive as
files in landing folders, in any order and batch sizes; the two code lookups
are read whole. One streaming query unions the four streams and, for every
micro-batch:

1. appends the batch's rows to per-table state folders, one folder per batch
   id, written with overwrite so a replayed batch replaces its own output, and
   partitioned by a hash bucket of the incident id (offense id for weapons);
2. finds the incidents the batch touches (directly, or through an offense
   for weapon rows);
3. rebuilds those incidents' documents from the state buckets they fall in
   with the batch document builder, and writes them as that batch's
   document version.

The current document of an (incident_id, incident_date) is its version from
the latest batch. Since rows only ever arrive, a rebuilt document supersedes
every earlier one; exact repeats, even across batches, are dropped by the
builder. Progress lives in the checkpoint, so a stopped job restarts where
it stopped and a replayed batch rewrites the same folders: nothing is lost,
doubled or left stale.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans.documents import (DOCUMENT_SCHEMA, PERIOD_END, PERIOD_START, DocumentTables,
                                     build_documents, period_incidents)

# Stored document versions keep full timestamp precision.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

STREAMED_COLUMNS = {
    "incident": ("incident_id", "incident_date"),
    "offender": ("incident_id", "offender_id", "age_num"),
    "offense": ("offense_id", "incident_id", "offense_code"),
    "weapon": ("offense_id", "weapon_id"),
}


def _state_schema(schemas: dict[str, T.StructType], table: str) -> T.StructType:
    return T.StructType([schemas[table][c] for c in STREAMED_COLUMNS[table]])


def _arrivals(spark: SparkSession, landing: dict[str, str], schemas: dict[str, T.StructType],
              max_files_per_trigger: int | None) -> DataFrame:
    """The four streams as one: (table, incident, offender, offense, weapon)
    with the arriving table's struct set and the others null."""
    streams = []
    for table in STREAMED_COLUMNS:
        reader = spark.readStream.schema(schemas[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(landing[table])
        cols = [F.lit(table).alias("table")]
        for other in STREAMED_COLUMNS:
            st = _state_schema(schemas, other)
            cols.append(F.struct(*[F.col(c) for c in STREAMED_COLUMNS[other]]).alias(other)
                        if other == table else F.lit(None).cast(st).alias(other))
        streams.append(rows.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), streams)


class DocumentStream:
    """Paths and settings of one continuously maintained document set."""

    def __init__(self, spark: SparkSession, landing: dict[str, str], schemas: dict[str, T.StructType],
                 lookups: dict[str, DataFrame], root: str, start=PERIOD_START, end=PERIOD_END,
                 buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.landing = landing
        self.schemas = schemas
        self.lookups = lookups
        self.root = root
        self.start, self.end = start, end

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def state_path(self, table: str) -> str:
        return os.path.join(self.root, "state", table)

    @property
    def store(self) -> str:
        return os.path.join(self.root, "documents")

    def _bucket(self, column: str):
        return F.pmod(F.xxhash64(F.col(column)), F.lit(self.buckets)).cast("int")

    def state(self, table: str, buckets=None) -> DataFrame:
        """Accumulated rows of a table, optionally only some buckets (the
        state is partitioned by a hash bucket of its incident or offense id,
        so a rebuild reads only the buckets a batch touches)."""
        schema = T.StructType(list(_state_schema(self.schemas, table).fields)
                              + [T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
        try:
            rows = self.spark.read.schema(schema).parquet(self.state_path(table))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                rows = self.spark.createDataFrame([], schema)
            else:
                raise
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(*buckets))
        return rows.drop("batch", "bucket")

    def _touched_buckets(self, ids: DataFrame, column: str) -> list[int]:
        return [r[0] for r in ids.select(self._bucket(column)).distinct().collect()]

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for table in STREAMED_COLUMNS:
            key = "offense_id" if table == "weapon" else "incident_id"
            rows = batch.where(F.col("table") == table).select(f"{table}.*")
            (rows.withColumn("bucket", self._bucket(key)).write.mode("overwrite").partitionBy("bucket")
             .parquet(os.path.join(self.state_path(table), f"batch={batch_id}")))
        touched = reduce(lambda a, b: a.unionByName(b), [
            batch.where(F.col("table") == "incident").select(F.col("incident.incident_id").alias("incident_id")),
            batch.where(F.col("table") == "offender").select(F.col("offender.incident_id").alias("incident_id")),
            batch.where(F.col("table") == "offense").select(F.col("offense.incident_id").alias("incident_id")),
            batch.where(F.col("table") == "weapon").select(F.col("weapon.offense_id").alias("offense_id"))
            .join(self.state("offense").select("offense_id", "incident_id"), "offense_id")
            .select("incident_id"),
        ]).distinct().persist()
        incident_buckets = self._touched_buckets(touched, "incident_id")
        offenses = self.state("offense", incident_buckets).join(touched, "incident_id", "left_semi")
        offense_buckets = self._touched_buckets(offenses.select("offense_id"), "offense_id")
        t = DocumentTables(incident=self.state("incident", incident_buckets),
                           offender=self.state("offender", incident_buckets),
                           offense=offenses, offense_type=self.lookups["offense_type"],
                           weapon=self.state("weapon", offense_buckets),
                           weapon_type=self.lookups["weapon_type"])
        incidents = period_incidents(t, self.start, self.end).join(touched, "incident_id", "left_semi")
        docs = build_documents(t, incidents)
        (docs.write.mode("overwrite").option("ignoreNullFields", "false")
         .option("timestampNTZFormat", _TS_FORMAT)
         .json(os.path.join(self.store, f"batch={batch_id}")))
        touched.unpersist()
        batch.unpersist()

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has landed, resuming from the checkpoint."""
        arrivals = _arrivals(self.spark, self.landing, self.schemas, max_files_per_trigger)
        q = (arrivals.writeStream.foreachBatch(self._apply)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def current(self) -> DataFrame:
        """The current document of every (incident_id, incident_date)."""
        stored = self.spark.read.schema(DOCUMENT_SCHEMA + ", batch bigint") \
            .option("timestampNTZFormat", _TS_FORMAT).json(self.store)
        latest = F.max_by(F.struct("offenders", "offenses"), "batch")
        return (stored.groupBy("incident_id", "incident_date").agg(latest.alias("d"))
                .select("incident_id", "incident_date", "d.offenders", "d.offenses"))
