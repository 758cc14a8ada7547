"""Load the incident files of many agencies, each with its own habits.

Every agency sends one CSV file, with its columns in any order and its dates in
one of a few declared formats. Fields are bound by header name, with one read for
each different header. A broken record never stops the load: it goes to a
quarantine with its file, a reason and its line as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import INCIDENT, Table
from blotter.functions.text import parse_timestamp
from blotter.operators.cleaning import typed
from blotter.operators.integrity import union_all
from blotter.sources.batches import read_committed, write_batch
from blotter.sources.csv import checked_header, csv_records, read_headers

DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSSSSS", "dd-MMM-yyyy hh:mm:ss.SSSSSS a")
QUARANTINE = "quarantine"
GOOD = "good"


def load_files(spark: SparkSession, files: list[str], target: str, table: Table = INCIDENT, formats=DATE_FORMATS) -> None:
    """Commit the files' good rows to ``table`` in ``target``, and the others to
    ``quarantine`` (file, reason, line).

    Reasons are field_count (more or fewer fields than the header), bad_date (a
    date in none of the ``formats``) and bad_value (any other field that does not
    fit its column's type). A header that names an unknown or repeated column is an
    error, and nothing is written. Columns that a file lacks are null.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in read_headers(spark, files).items():
        by_header.setdefault(tuple(checked_header(header, table.column_names, path)), []).append(path)
    parts = []
    for names, paths in by_header.items():
        records = csv_records(spark, paths, names)
        values, bad = [], {"bad_date": F.lit(False), "bad_value": F.lit(False)}
        for c in table.columns:
            if c.name not in names:
                values.append(F.lit(None).cast(c.type).alias(c.name))
                continue
            dated = c.type in ("date", "timestamp_ntz")
            value = parse_timestamp(c.name, formats).cast(c.type) if dated else typed(F.col(c.name), c.type)
            values.append(value.alias(c.name))
            reason = "bad_date" if dated else "bad_value"
            bad[reason] = bad[reason] | (F.col(c.name).isNotNull() & value.isNull())
        outcome = F.when(F.col("_broken"), "field_count").when(bad["bad_date"], "bad_date").when(bad["bad_value"], "bad_value")
        parts.append(records.select("_file", "_line", F.coalesce(outcome, F.lit(GOOD)).alias("_reason"), *values))
    rows = union_all(parts)
    write_batch(spark, target, {
        table.name: rows.where(F.col("_reason") == GOOD).select(*table.column_names),
        QUARANTINE: rows.where(F.col("_reason") != GOOD).select(
            F.col("_file").alias("file"), F.col("_reason").alias("reason"), F.col("_line").alias("line"))})


def agency_report(spark: SparkSession, target: str, agency_of_file) -> DataFrame:
    """What was loaded and set aside for each agency. ``agency_of_file`` turns the
    column ``file`` into an agency id, as a broken line may not give it away."""
    loaded = read_committed(spark, target, INCIDENT.name).select(
        "agency_id", F.lit(GOOD).alias("reason"), "incident_date", F.col("incident_hour").cast("long").alias("hours"))
    bad = read_committed(spark, target, QUARANTINE).select(
        agency_of_file(F.col("file")).alias("agency_id"), "reason", F.lit(None).cast("timestamp_ntz").alias("incident_date"),
        F.lit(None).cast("long").alias("hours"))
    return loaded.unionByName(bad).groupBy("agency_id").agg(
        F.count_if(F.col("reason") == GOOD).alias("n_loaded"), F.count_if(F.col("reason") == "field_count").alias("n_field_count"),
        F.count_if(F.col("reason") == "bad_date").alias("n_bad_date"), F.min("incident_date").alias("first_date"),
        F.max("incident_date").alias("last_date"), F.sum("hours").alias("total_hours"))
