"""Integrity jobs over a whole extract: not-null, primary-key and
foreign-key checks, cascading deletes, delete blockers, orphan removal,
repeat removal, per-row quarantine and key profiling.

Each job takes ``(spark, root)`` with one Parquet folder per table under
``root``; jobs that write take a ``target`` folder (a fresh folder under the
shared work folder by default).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import EXTRACT, INCIDENT_LEVEL, Catalog
from blotter.operators import integrity as I
from blotter.operators.cleaning import repair_headers
from blotter.operators.rules import label_rows
from blotter.session import fresh_dir
from blotter.sources.extract import read_table


def read_extract(spark: SparkSession, root: str, names=None, catalog: Catalog = EXTRACT) -> dict[str, DataFrame]:
    """Raw tables with repaired header names (values untouched)."""
    names = names or catalog.names
    return {n: repair_headers(read_table(spark, root, n), catalog[n].header_rules) for n in names}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return I.check_not_null(read_extract(spark, root), EXTRACT)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_primary_keys(read_extract(spark, root), EXTRACT)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_foreign_keys(read_extract(spark, root), EXTRACT)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return I.integrity_report(read_extract(spark, root), EXTRACT)


def _write_tables(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(target, name)
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def cascade_delete(spark: SparkSession, tables: dict[str, DataFrame], table: str, predicate,
                   target: str, catalog: Catalog = EXTRACT) -> DataFrame:
    """Run a cascading delete, write the remaining rows of every table under
    ``target`` and return (table_name, n_before, n_deleted, n_after)."""
    remaining = I.cascade_delete(tables, catalog, table, predicate)
    paths = _write_tables(remaining, target)
    return I.delete_counts(tables, {n: spark.read.parquet(p) for n, p in paths.items()})


def cascade_delete_month(spark: SparkSession, root: str, month_num: int = 1,
                         target: str | None = None) -> DataFrame:
    """Delete the report months numbered ``month_num`` with every incident of
    those reports and all rows below them."""
    names = ["report_month", "incident", "offense", "offender", "victim", "weapon",
             "victim_offense", "victim_offender_rel"]
    return cascade_delete(spark, read_extract(spark, root, names), "report_month",
                          F.col("month_num") == month_num,
                          target or fresh_dir(spark, "cascade-delete-month"))


def cascade_delete_offender(spark: SparkSession, root: str, divisor: int = 10,
                            target: str | None = None) -> DataFrame:
    """Delete offenders whose id is divisible by ``divisor`` with their
    victim-offender relationship rows; victims stay."""
    names = ["offender", "victim", "victim_offender_rel"]
    return cascade_delete(spark, read_extract(spark, root, names), "offender",
                          F.col("offender_id") % divisor == 0,
                          target or fresh_dir(spark, "cascade-delete-offender"))


def check_delete_blockers(spark: SparkSession, root: str, offense_group: str = "B",
                          state_abbr: str = "QD") -> DataFrame:
    """Rows blocking the delete of offense types of a group and of the
    agencies of a state, through keys that do not cascade."""
    tables = read_extract(spark, root, ["agencies", "report_month", "offense_type",
                                        "incident", "offense"])
    return I.union_all([
        I.delete_blockers(tables, EXTRACT, "offense_type", F.col("offense_group") == offense_group),
        I.delete_blockers(tables, EXTRACT, "agencies", F.col("state_abbr") == state_abbr),
    ])


def orphan_closure(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Remove orphans along all foreign keys until none is left, write the
    kept rows of every table and report (n_before, n_removed, n_after, passes)."""
    tables = read_extract(spark, root)
    kept, _, counts, passes = I.orphan_closure(tables, EXTRACT)
    _write_tables(kept, target or fresh_dir(spark, "orphan-closure"))
    return counts.select("table_name", "n_before",
                         (F.col("n_before") - F.col("n_after")).alias("n_removed"), "n_after",
                         F.lit(passes).cast("int").alias("passes"))


def dedupe_repeated_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Drop exact repeated rows from every incident-level table, write the
    deduplicated tables and report the copies removed."""
    target = target or fresh_dir(spark, "deduplicated")
    tables = read_extract(spark, root, INCIDENT_LEVEL)
    paths = _write_tables({n: df.dropDuplicates() for n, df in tables.items()}, target)
    parts = []
    for n, df in tables.items():
        written = spark.read.parquet(paths[n])
        parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(n).alias("table_name"), F.col("n").alias("n_rows"), F.lit(0).cast("bigint").alias("n_distinct")))
        parts.append(written.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(n).alias("table_name"), F.lit(0).cast("bigint").alias("n_rows"), F.col("n").alias("n_distinct")))
    out = I.union_all(parts).groupBy("table_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_distinct").alias("n_distinct"))
    return out.select("table_name", F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.col("n_distinct").cast("bigint").alias("n_distinct"),
                      (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_dropped"))


QUARANTINE_TABLES = ("incident", "offense", "offender", "victim", "weapon")


def quarantine_bad_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Label every row with 'good' or the first row rule it breaks, write the
    rows once partitioned by outcome (the 'good' partition is the clean
    table, the others the quarantine with table, rule and row content), and
    count rows per table and outcome from what was written."""
    target = target or fresh_dir(spark, "quarantine")
    parts = []
    for name in QUARANTINE_TABLES:
        labelled = label_rows(read_table(spark, root, name), EXTRACT[name])
        path = os.path.join(target, name)
        labelled.write.mode("errorifexists").partitionBy("outcome").parquet(path)
        written = spark.read.schema(labelled.schema).parquet(path)
        parts.append(written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "outcome", "n_rows"))
    return I.union_all(parts)


PROFILED = {
    "incident": ("incident_id", "agency_id", "did"),
    "offense": ("offense_id", "incident_id", "offense_code"),
    "offender": ("offender_id", "incident_id"),
    "victim": ("victim_id", "incident_id"),
    "weapon": ("offense_id", "weapon_id"),
}


def approx_key_profile(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact row and null counts and a HyperLogLog++ estimate of distinct
    values per key column, one aggregation pass per table: mergeable
    sketches, so the cost is one scan with no shuffle of the values."""
    parts = []
    for name, columns in PROFILED.items():
        df = read_table(spark, root, name)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                     F.approx_count_distinct(c, rsd).alias(f"{c}__nd")]
        stats = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(f"{c}__null").cast("bigint").alias("n_null"),
                                     F.col(f"{c}__nd").cast("double").alias("approx_distinct"))
                            for c in columns])
        parts.append(stats.select(F.lit(name).alias("table_name"), "n_rows",
                                  F.explode(entries).alias("e"))
                     .select("table_name", "e.column_name", "n_rows", "e.n_null", "e.approx_distinct"))
    return I.union_all(parts)


# Oracle SQL (DuckDB), generated from the catalog ---------------------------

def _not_null_sql(catalog: Catalog = EXTRACT) -> str:
    parts = []
    for t in catalog.tables:
        for c in t.not_null:
            parts.append(f"SELECT '{t.name}' AS table_name, 'not_null' AS rule, '{c}' AS key, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM {t.name}")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE n_rows > 0"


def _pk_sql(catalog: Catalog = EXTRACT, report: bool = False) -> str:
    parts = []
    for t in catalog.tables:
        pk = list(t.primary_key)
        text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in pk)
        nulls = " OR ".join(f"{c} IS NULL" for c in pk)
        inner = (f"SELECT {', '.join(pk)}, count(*) AS n_rows FROM {t.name} GROUP BY ALL "
                 f"HAVING count(*) > 1 OR {nulls}")
        if report:
            parts.append(f"SELECT '{t.name}' AS table_name, 'primary_key' AS rule, "
                         f"'{'|'.join(pk)}' AS key, sum(n_rows) AS n_rows FROM ({inner})")
        else:
            parts.append(f"SELECT '{t.name}' AS table_name, {text} AS key_value, n_rows FROM ({inner})")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) WHERE n_rows > 0" if report else body


def _fk_sql(catalog: Catalog = EXTRACT) -> str:
    parts = []
    for fk in catalog.foreign_keys:
        parts.append(
            f"SELECT '{fk.child}' AS child_table, '{fk.child_column}' AS child_column, "
            f"'{fk.parent}' AS parent_table, '{fk.parent_column}' AS parent_column, "
            f"count(*) AS n_rows FROM {fk.child} c WHERE c.{fk.child_column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.child_column})")
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEYS_SQL = _pk_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
INTEGRITY_REPORT_SQL = f"""
{CHECK_NOT_NULL_SQL}
UNION ALL {_pk_sql(report=True)}
UNION ALL SELECT child_table, 'foreign_key', child_column, n_rows FROM ({CHECK_FOREIGN_KEYS_SQL}) WHERE n_rows > 0
"""

CASCADE_DELETE_MONTH_SQL = """
WITH dm AS (SELECT DISTINCT did FROM report_month WHERE month_num = 1 AND did IS NOT NULL),
di AS (SELECT DISTINCT incident_id FROM incident WHERE did IN (SELECT did FROM dm)),
dof AS (SELECT DISTINCT offense_id FROM offense WHERE incident_id IN (SELECT incident_id FROM di)),
dor AS (SELECT DISTINCT offender_id FROM offender WHERE incident_id IN (SELECT incident_id FROM di)),
dv AS (SELECT DISTINCT victim_id FROM victim WHERE incident_id IN (SELECT incident_id FROM di)),
c AS (
  SELECT 'report_month' AS table_name, count(*) AS n_before, count(*) FILTER (WHERE month_num = 1) AS n_deleted FROM report_month
  UNION ALL SELECT 'incident', count(*), count(*) FILTER (WHERE did IN (SELECT did FROM dm)) FROM incident
  UNION ALL SELECT 'offense', count(*), count(*) FILTER (WHERE incident_id IN (SELECT incident_id FROM di)) FROM offense
  UNION ALL SELECT 'offender', count(*), count(*) FILTER (WHERE incident_id IN (SELECT incident_id FROM di)) FROM offender
  UNION ALL SELECT 'victim', count(*), count(*) FILTER (WHERE incident_id IN (SELECT incident_id FROM di)) FROM victim
  UNION ALL SELECT 'weapon', count(*), count(*) FILTER (WHERE offense_id IN (SELECT offense_id FROM dof)) FROM weapon
  UNION ALL SELECT 'victim_offense', count(*), count(*) FILTER (
      WHERE victim_id IN (SELECT victim_id FROM dv) OR offense_id IN (SELECT offense_id FROM dof)) FROM victim_offense
  UNION ALL SELECT 'victim_offender_rel', count(*), count(*) FILTER (
      WHERE victim_id IN (SELECT victim_id FROM dv) OR offender_id IN (SELECT offender_id FROM dor)) FROM victim_offender_rel)
SELECT table_name, n_before, n_deleted, n_before - n_deleted AS n_after FROM c
"""

CASCADE_DELETE_OFFENDER_SQL = """
WITH c AS (
  SELECT 'offender' AS table_name, count(*) AS n_before, count(*) FILTER (WHERE offender_id % 10 = 0) AS n_deleted FROM offender
  UNION ALL SELECT 'victim', count(*), 0 FROM victim
  UNION ALL SELECT 'victim_offender_rel', count(*), count(*) FILTER (
      WHERE offender_id IN (SELECT offender_id FROM offender WHERE offender_id % 10 = 0)) FROM victim_offender_rel)
SELECT table_name, n_before, n_deleted, n_before - n_deleted AS n_after FROM c
"""

CHECK_DELETE_BLOCKERS_SQL = """
SELECT 'offense_type' AS parent_table, o.offense_code AS parent_key, 'offense' AS child_table, count(*) AS n_rows
FROM offense o WHERE o.offense_code IN (SELECT offense_code FROM offense_type WHERE offense_group = 'B')
GROUP BY o.offense_code
UNION ALL
SELECT 'agencies', CAST(i.agency_id AS VARCHAR), 'incident', count(*)
FROM incident i WHERE i.agency_id IN (SELECT agency_id FROM agencies WHERE state_abbr = 'QD')
GROUP BY i.agency_id
UNION ALL
SELECT 'agencies', CAST(m.agency_id AS VARCHAR), 'report_month', count(*)
FROM report_month m WHERE m.agency_id IN (SELECT agency_id FROM agencies WHERE state_abbr = 'QD')
GROUP BY m.agency_id
"""

DEDUPE_REPEATED_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_dropped"
    for t in INCIDENT_LEVEL)


def _quarantine_sql() -> str:
    parts = []
    for name in QUARANTINE_TABLES:
        t = EXTRACT[name]
        nn = " OR ".join(f"{c} IS NULL" for c in t.not_null)
        tl = " OR ".join(f"length(rtrim({c.name}, ' ')) > {c.length}" for c in t.sized) or "false"
        bt = "false"
        if name == "victim":
            rec = "CASE WHEN age_num IN ('BB','NB','NN','NS') THEN '0' ELSE age_num END"
            bt = (f"({rec}) IS NOT NULL AND NOT (regexp_full_match(trim({rec}), '-?[0-9]+') "
                  f"AND TRY_CAST(trim({rec}) AS SMALLINT) IS NOT NULL)")
        parts.append(
            f"SELECT '{name}' AS table_name, CASE WHEN {nn} THEN 'not_null' "
            f"WHEN coalesce({tl}, false) THEN 'too_long' WHEN {bt} THEN 'bad_type' ELSE 'good' END AS outcome "
            f"FROM {name}")
    return ("SELECT table_name, outcome, count(*) AS n_rows FROM (\n" + "\nUNION ALL ".join(parts)
            + "\n) GROUP BY table_name, outcome")


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()
