"""Delete agencies with their monthly reports and everything below those.

Reports cascade to incidents and incidents to their children, but an incident's
own agency reference does not: an incident that names the agency without hanging
below one of its reports blocks the delete. Every requested agency is judged on
its own, so one blocked agency does not hold back the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.integrity import union_all
from blotter.session import fresh_dir, stage
from blotter.sources.extract import read_table

# Table -> (parent table, column that both share), every parent before its children.
LINKS = {
    "report_month": (("agencies", "agency_id"),),
    "incident": (("report_month", "did"),),
    "offense": (("incident", "incident_id"),),
    "offender": (("incident", "incident_id"),),
    "victim": (("incident", "incident_id"),),
    "property": (("incident", "incident_id"),),
    "arrestee": (("incident", "incident_id"),),
    "weapon": (("offense", "offense_id"),),
    "victim_offense": (("offense", "offense_id"), ("victim", "victim_id")),
    "victim_offender_rel": (("victim", "victim_id"), ("offender", "offender_id")),
    "victim_injury": (("victim", "victim_id"),),
    "property_desc": (("property", "property_id"),),
}


def _reached(tables: dict[str, DataFrame], requested: DataFrame):
    """For every table, the rows below each requested agency as distinct key
    tuples with their number of rows, and the keys that its children refer to."""
    agencies = tables["agencies"].join(requested, F.col("agency_id") == F.col("owner"))
    rows = {"agencies": agencies.groupBy("owner").agg(F.count(F.lit(1)).alias("n"))}
    keys = {("agencies", "agency_id"): requested.select("owner", F.col("owner").alias("_k"))}
    for name, links in LINKS.items():
        wanted = {column for child in LINKS.values() for parent, column in child if parent == name}
        columns = sorted({column for _, column in links} | wanted)
        # A tuple found through both parents stands for the same rows, so it counts once.
        found = union_all([
            tables[name].select(*columns).join(keys[link], F.col(link[1]) == F.col("_k"))
            .groupBy("owner", *columns).agg(F.count(F.lit(1)).alias("n")) for link in links])
        if len(links) > 1:
            found = found.groupBy("owner", *columns).agg(F.max("n").alias("n"))
        rows[name] = stage(found, "reached-rows") if wanted else found
        for column in wanted:
            keys[(name, column)] = (rows[name].where(F.col(column).isNotNull())
                                    .select("owner", F.col(column).alias("_k")).distinct())
    return rows, keys


def delete_agencies(spark: SparkSession, root: str, state: str = "QC", target: str | None = None) -> DataFrame:
    """Delete the agencies of a state. Writes the remaining rows of every table
    under ``target/remaining`` and the blocking incidents, with the agency each
    blocks, under ``target/blocking``. Returns, for every requested agency and
    table, the rows reached, the blocking rows and whether the agency is deleted."""
    target = target or fresh_dir(spark, "agency-delete")
    tables = {name: read_table(spark, root, name) for name in ("agencies", *LINKS)}
    requested = stage(tables["agencies"].where((F.col("state_abbr") == state) & F.col("agency_id").isNotNull())
                      .select(F.col("agency_id").alias("owner")).distinct(), "requested-agencies")
    rows, keys = _reached(tables, requested)

    months = keys[("report_month", "did")].select(F.col("owner").alias("agency_id"), F.col("_k").alias("did"))
    path = os.path.join(target, "blocking")
    (tables["incident"].join(requested, F.col("agency_id") == F.col("owner"), "left_semi")
     .join(months, ["agency_id", "did"], "left_anti").withColumn("blocked_agency_id", F.col("agency_id"))
     .write.parquet(path))
    blocking = (spark.read.parquet(path).groupBy(F.col("blocked_agency_id").alias("owner"))
                .agg(F.count(F.lit(1)).alias("n_blocking")))

    deleted = requested.join(blocking, "owner", "left_anti")
    # Written first, the deleted keys have a known size: whole tables are shuffled only where these are many.
    gone = {link: stage(found.join(deleted, "owner", "left_semi").select("_k").distinct(), "deleted-keys")
            for link, found in keys.items()}
    for name, df in tables.items():
        for link in LINKS.get(name, (("agencies", "agency_id"),)):
            df = df.join(gone[link], F.col(link[1]) == F.col("_k"), "left_anti")
        df.write.parquet(os.path.join(target, "remaining", name))

    reached = union_all([df.groupBy("owner").agg(F.sum("n").alias("n_reached"))
                         .withColumn("table_name", F.lit(name)) for name, df in rows.items()])
    return (requested.join(blocking, "owner", "left")
            .withColumn("table_name", F.explode(F.array(*map(F.lit, tables))))
            .join(reached, ["owner", "table_name"], "left")
            .select(F.col("owner").alias("agency_id"), "table_name",
                    F.coalesce("n_reached", F.lit(0).cast("long")).alias("n_reached"),
                    F.when(F.col("table_name") == "incident", F.coalesce("n_blocking", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("n_blocking"),
                    F.col("n_blocking").isNull().alias("deleted")))


def _delete_agencies_sql() -> str:
    """Numbers every row, follows the links downwards, and counts each row once."""
    parts = ["q AS (SELECT DISTINCT agency_id AS a FROM agencies WHERE state_abbr = 'QC' AND agency_id IS NOT NULL)",
             "r_agencies AS (SELECT q.a, x.* FROM agencies x JOIN q ON x.agency_id = q.a)"]
    for name, links in LINKS.items():
        if len(links) == 1:
            (parent, c), = links
            source = f"SELECT k.a, x.* FROM {name} x JOIN (SELECT DISTINCT a, {c} FROM r_{parent}) k USING ({c})"
        else:
            parts.append(f"n_{name} AS MATERIALIZED (SELECT *, row_number() OVER () AS nth FROM {name})")
            source = " UNION ".join(f"SELECT k.a, x.nth FROM n_{name} x JOIN r_{parent} k USING ({c})"
                                    for parent, c in links)
        parts.append(f"r_{name} AS ({source})")
    counts = " UNION ALL ".join(f"SELECT a, '{name}' AS table_name, count(*) AS n FROM r_{name} GROUP BY a"
                                for name in ("agencies", *LINKS))
    names = ", ".join(f"('{name}')" for name in ("agencies", *LINKS))
    return f"""WITH {", ".join(parts)},
b AS (SELECT agency_id AS a, count(*) AS n FROM incident i WHERE agency_id IN (SELECT a FROM q)
      AND NOT EXISTS (SELECT 1 FROM r_report_month m WHERE m.a = i.agency_id AND m.did = i.did) GROUP BY 1),
c AS ({counts})
SELECT q.a AS agency_id, t.table_name, coalesce(c.n, 0) AS n_reached,
       CASE WHEN t.table_name = 'incident' THEN coalesce(b.n, 0) ELSE 0 END AS n_blocking, b.n IS NULL AS deleted
FROM q CROSS JOIN (VALUES {names}) t(table_name) LEFT JOIN c ON c.a = q.a AND c.table_name = t.table_name
LEFT JOIN b ON b.a = q.a"""


DELETE_AGENCIES_SQL = _delete_agencies_sql()
