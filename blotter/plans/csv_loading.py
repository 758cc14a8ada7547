"""Load an extract from its raw CSV files into typed tables.

Files are found by table name in any case and bound to the declared columns by
their repaired header names. Every row is judged on its own: rows that break a
rule go to a quarantine with the reason, all others load, and the tables become
visible together once the last one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import CSV_EXTRACT, Catalog, Table
from blotter.functions.text import iso_date
from blotter.operators.cleaning import cast_to_schema, fill_defaults, fit_strings, repaired_name
from blotter.operators.integrity import union_all
from blotter.operators.rules import GOOD, label_rows
from blotter.session import run_together
from blotter.sources.batches import committed_tables, write_batch
from blotter.sources.csv import checked_header, csv_records, manifest_files, read_header

QUARANTINE = "quarantine"
FIELD_COUNT = "field_count"
_DATES = ("date", "timestamp_ntz", "timestamp")
_INTEGERS = ("bigint", "int", "smallint", "tinyint")


def bind_columns(records: DataFrame, table: Table) -> DataFrame:
    """Records with dates in ISO form, and defaults for columns that the file lacks."""
    dates = {c.name: iso_date(c.name) for c in table.columns if c.type in _DATES and c.name in records.columns}
    return fill_defaults(records.withColumns(dates), table)


def judge_records(records: DataFrame, table: Table) -> DataFrame:
    """Bound records with the ``outcome`` of the row rules, or field_count."""
    rows = label_rows(bind_columns(records, table), table).withColumn(
        "outcome", F.when(F.col("_broken"), FIELD_COUNT).otherwise(F.col("outcome")))
    # Filters stay above generated columns, so each rule is tested once for a row.
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def load_csv_extract(spark: SparkSession, root: str, state: str, year: int, target: str,
                     catalog: Catalog = CSV_EXTRACT) -> DataFrame:
    """Load the files under ``{root}/{state}-{year}/`` into the tables of
    ``target`` and profile what was loaded: one row per column (see ``profile``).
    Bad rows are committed beside them as table ``quarantine`` (table_name,
    reason, content as JSON); a record with more or fewer fields than its header
    has the reason field_count and its line as content. A missing file, or a
    header that names an unknown or repeated column, fails before anything is
    written."""
    files = manifest_files(spark, root, state, year, catalog.names)

    def header(table: Table) -> list[str]:
        raw = [repaired_name(c, table.header_rules) for c in read_header(spark, files[table.name])]
        return checked_header(raw, table.column_names, files[table.name])

    headers = dict(zip(catalog.names, run_together(header, catalog.tables)))

    def judged(table: Table) -> DataFrame:
        has_text = any(c.type == "string" for c in table.columns)
        return judge_records(csv_records(spark, [files[table.name]], headers[table.name], line_breaks=has_text), table)

    loaded, bad = {}, []
    for table, rows in zip(catalog.tables, run_together(judged, catalog.tables)):
        loaded[table.name] = fit_strings(cast_to_schema(rows.where(F.col("outcome") == GOOD), table), table)
        content = F.when(F.col("_broken"), F.to_json(F.struct(F.col("_line").alias("line")))).otherwise(
            F.to_json(F.struct(*table.column_names)))
        bad.append(rows.where(F.col("outcome") != GOOD).select(
            F.lit(table.name).alias("table_name"), F.col("outcome").alias("reason"), content.alias("content")))
    write_batch(spark, target, {QUARANTINE: union_all(bad), **loaded})
    return profile(spark, target, catalog)


def profile(spark: SparkSession, store: str, catalog: Catalog = CSV_EXTRACT) -> DataFrame:
    """For each column of the loaded tables: the table's loaded and bad rows,
    non-null values, the sum of integers, and the bounds of dates."""
    parts, stored = [], committed_tables(spark, store)
    for table in catalog.tables:
        values = []
        for c in table.columns:
            total = F.sum(F.col(c.name).cast("decimal(20,0)")) if c.type in _INTEGERS else F.lit(None)
            first, last = (F.min(c.name), F.max(c.name)) if c.type in _DATES else (F.lit(None), F.lit(None))
            values.append(F.struct(
                F.lit(c.name).alias("column_name"), F.count(c.name).alias("n_filled"),
                total.cast("decimal(38,0)").alias("total"), first.cast("timestamp_ntz").alias("earliest"),
                last.cast("timestamp_ntz").alias("latest")))
        parts.append(stored[table.name]
                     .agg(F.count(F.lit(1)).alias("n_loaded"), F.array(*values).alias("columns"))
                     .select(F.lit(table.name).alias("table_name"), "n_loaded", F.inline("columns")))
    bad = stored[QUARANTINE].groupBy("table_name").agg(F.count(F.lit(1)).alias("n_bad"))
    return union_all(parts).join(bad, "table_name", "left").select(
        "table_name", "column_name", "n_loaded", F.coalesce("n_bad", F.lit(0).cast("long")).alias("n_bad"),
        "n_filled", "total", "earliest", "latest")
