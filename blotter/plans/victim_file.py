"""A file of victims that can be published: no ids, and traits coarse enough
that several victims share every record.

Victims are counted by their traits first, so every later step handles counts of
groups instead of victims. Each round publishes the groups that are large enough
and merges the others by one trait less.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import VICTIM_AGE_CODES
from blotter.functions.text import parse_integer, recode
from blotter.session import cut_lineage, fresh_dir
from blotter.sources.extract import read_table

PERSON = 7
TRAITS = ("agency_id", "state_abbr", "month", "age_from", "sex_code", "race_id")
DROPPED = ("agency_id", "month", "race_id", "age_from")  # one before each further round


def victim_traits(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with the traits that may be published; unknown ones are null."""
    age = parse_integer(recode("age_num", VICTIM_AGE_CODES, "0")).cast("int")
    victims = read_table(spark, root, "victim").where(F.col("victim_type_id") == PERSON).select(
        "victim_id", "incident_id", F.when(age >= 0, age - age % 10).alias("age_from"), "sex_code", "race_id").distinct()
    incidents = read_table(spark, root, "incident").groupBy("incident_id").agg(
        F.min("agency_id").alias("agency_id"), F.trunc(F.min("incident_date"), "month").alias("month"))
    states = read_table(spark, root, "agencies").groupBy("agency_id").agg(F.min("state_abbr").alias("state_abbr"))
    return victims.join(incidents, "incident_id", "left").join(states, "agency_id", "left").select("victim_id", *TRAITS)


def public_victim_file(spark: SparkSession, root: str, target: str | None = None, least: int = 5) -> DataFrame:
    """Publish groups of at least ``least`` victims with equal traits.

    ``records`` below the target folder holds the published groups, with the
    round that published them and null for traits dropped by then; ``withheld``
    holds the number of victims who share too little with others."""
    target = target or fresh_dir(spark, "victim-file")
    left, traits, published = victim_traits(spark, root).withColumn("n_victims", F.lit(1)), list(TRAITS), []
    for number, dropped in enumerate((None, *DROPPED), 1):
        traits = [t for t in traits if t != dropped]
        groups = cut_lineage(left.groupBy(*traits).agg(F.sum("n_victims").alias("n_victims")))
        published.append(groups.where(F.col("n_victims") >= least).withColumn("round", F.lit(number)))
        left = groups.where(F.col("n_victims") < least)
    records = published[0]
    for more in published[1:]:
        records = records.unionByName(more, allowMissingColumns=True)
    records.select("round", *TRAITS, "n_victims").write.parquet(os.path.join(target, "records"))
    left.agg(F.coalesce(F.sum("n_victims"), F.lit(0)).alias("n_victims")).write.parquet(os.path.join(target, "withheld"))
    return spark.read.parquet(os.path.join(target, "records"))


PUBLIC_VICTIM_FILE_SQL = """
WITH v AS (SELECT DISTINCT victim_id, incident_id, sex_code, race_id,
             CASE WHEN age_num IN ('BB', 'NB', 'NN', 'NS') THEN '0' ELSE trim(age_num) END AS a
           FROM victim WHERE victim_type_id = 7),
i AS (SELECT incident_id, min(agency_id) AS agency_id, CAST(date_trunc('month', min(incident_date)) AS DATE) AS month
      FROM incident GROUP BY 1),
t AS (SELECT victim_id, i.agency_id, s.state_abbr, month, sex_code, race_id,
             CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS SMALLINT) // 10 * 10 END AS age_from
      FROM v LEFT JOIN i USING (incident_id)
      LEFT JOIN (SELECT agency_id, min(state_abbr) AS state_abbr FROM agencies GROUP BY 1) s USING (agency_id)),
r1 AS (SELECT *, count(*) OVER (PARTITION BY agency_id, state_abbr, month, age_from, sex_code, race_id) AS n FROM t),
r2 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY state_abbr, month, age_from, sex_code, race_id) AS n) FROM r1 WHERE n < 5),
r3 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY state_abbr, age_from, sex_code, race_id) AS n) FROM r2 WHERE n < 5),
r4 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY state_abbr, age_from, sex_code) AS n) FROM r3 WHERE n < 5),
r5 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY state_abbr, sex_code) AS n) FROM r4 WHERE n < 5),
p AS (SELECT 1 AS round, agency_id, state_abbr, month, age_from, sex_code, race_id FROM r1 WHERE n >= 5
      UNION ALL SELECT 2, NULL, state_abbr, month, age_from, sex_code, race_id FROM r2 WHERE n >= 5
      UNION ALL SELECT 3, NULL, state_abbr, NULL, age_from, sex_code, race_id FROM r3 WHERE n >= 5
      UNION ALL SELECT 4, NULL, state_abbr, NULL, age_from, sex_code, NULL FROM r4 WHERE n >= 5
      UNION ALL SELECT 5, NULL, state_abbr, NULL, NULL, sex_code, NULL FROM r5 WHERE n >= 5)
SELECT *, count(*) AS n_victims FROM p GROUP BY ALL
"""
