"""Summary reports over a whole extract: clearance by agency and offense
category, the value of stolen and recovered property, victims by relationship
to the offender, and weeks with far more offenses than those before.

Each job takes ``(spark, root)``. Repeated rows never change a figure: child
tables are reduced to distinct keys before they meet their incident, so no join
multiplies what is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.catalog import VICTIM_AGE_CODES
from blotter.functions.text import parse_integer, recode
from blotter.sources.extract import read_table

NOT_CLEARED = 9
RECOVERED, STOLEN = 5, 7
NO_WEAPON = "None"
FIRST_WEEK, LAST_WEEK = "2023-01-02", "2023-12-25"
WEEKS_BEFORE = 8


def agency_clearance_report(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of every agency and offense category, how many were cleared by
    arrest or exceptionally, and their number per 100,000 residents. Agencies
    not on file keep their row, without name and rate."""
    categories = (read_table(spark, root, "offense_type").select("offense_code", "offense_category_name")
                  .where(F.col("offense_category_name").isNotNull()).distinct())
    offenses = (read_table(spark, root, "offense").select("incident_id", "offense_code")
                .join(categories, "offense_code").select("incident_id", "offense_category_name").distinct())
    arrests = (read_table(spark, root, "arrestee").select("incident_id").distinct()
               .withColumn("arrest", F.lit(True)))
    incidents = read_table(spark, root, "incident").groupBy("incident_id").agg(
        F.collect_set("agency_id").alias("agencies"),
        F.coalesce(F.bool_or(F.col("cleared_except_id") != NOT_CLEARED), F.lit(False)).alias("exceptional"))
    arrest = F.coalesce("arrest", F.lit(False))
    counts = (incidents.join(arrests, "incident_id", "left").join(offenses, "incident_id")
              .select(F.explode("agencies").alias("agency_id"), "offense_category_name",
                      arrest.alias("arrest"), (F.col("exceptional") & ~arrest).alias("exceptional"))
              .groupBy("agency_id", "offense_category_name")
              .agg(F.count(F.lit(1)).alias("n_incidents"), F.count_if("arrest").alias("n_arrest"),
                   F.count_if("exceptional").alias("n_exceptional")))
    agencies = read_table(spark, root, "agencies").select(
        "agency_id", F.trim("pub_agency_name").alias("agency_name"), "population").distinct()
    return counts.join(agencies, "agency_id", "left").select(
        "agency_id", "agency_name", "offense_category_name", "n_incidents", "n_arrest", "n_exceptional",
        ((F.col("n_arrest") + F.col("n_exceptional")) / F.col("n_incidents")).alias("clearance_rate"),
        F.when(F.col("population") != 0, F.col("n_incidents") * 100000 / F.col("population"))
        .alias("incidents_per_100k"))


def stolen_property_report(spark: SparkSession, root: str) -> DataFrame:
    """Number and value of stolen and recovered items by month of the incident
    and kind of item. Items without a value count, and add nothing to the value."""
    properties = (read_table(spark, root, "property").where(F.col("prop_loss_id").isin(RECOVERED, STOLEN))
                  .select("property_id", "incident_id", "prop_loss_id").distinct())
    months = (read_table(spark, root, "incident").groupBy("incident_id").agg(F.min("incident_date").alias("first"))
              .where(F.col("first").isNotNull())
              .select("incident_id", F.trunc("first", "month").alias("month")))
    items = read_table(spark, root, "property_desc").distinct().select("property_id", "prop_desc_id", "property_value")

    def count(loss: int):
        return F.count_if(F.col("prop_loss_id") == loss)

    def value(loss: int):
        return F.coalesce(F.sum(F.when(F.col("prop_loss_id") == loss, F.col("property_value"))), F.lit(0).cast("long"))

    sums = (items.join(properties, "property_id").join(months, "incident_id").groupBy("month", "prop_desc_id")
            .agg(count(STOLEN).alias("n_stolen"), value(STOLEN).alias("stolen_value"),
                 count(RECOVERED).alias("n_recovered"), value(RECOVERED).alias("recovered_value")))
    names = read_table(spark, root, "prop_desc_type").select(
        "prop_desc_id", F.col("prop_desc_name").alias("item")).distinct()
    return sums.join(names, "prop_desc_id", "left").select(
        "month", "prop_desc_id", "item", "n_stolen", "stolen_value", "n_recovered", "recovered_value")


def victim_relationship_report(spark: SparkSession, root: str) -> DataFrame:
    """Victims by their relationship to an offender and the category of an
    offense against them: how many there were, were injured, faced a weapon, and
    had someone arrested for their incident, with their median age. A victim
    counts once in a row, whatever the number of offenders or offenses."""
    def marked(table: str, key: str, mark: str) -> DataFrame:
        return read_table(spark, root, table).select(key).distinct().withColumn(mark, F.lit(True))

    victims = read_table(spark, root, "victim").select(
        "victim_id", "incident_id", parse_integer(recode("age_num", VICTIM_AGE_CODES, "0")).alias("age")).distinct()
    relationships = read_table(spark, root, "victim_offender_rel").select("victim_id", "relationship_id").distinct()
    categories = (read_table(spark, root, "offense_type").select("offense_code", "offense_category_name")
                  .where(F.col("offense_category_name").isNotNull()).distinct())
    weapons = read_table(spark, root, "weapon_type").where(F.col("weapon_name") != NO_WEAPON).select("weapon_id")
    armed = (read_table(spark, root, "weapon").join(weapons, "weapon_id", "left_semi")
             .select("offense_id").distinct().withColumn("armed", F.lit(True)))
    offenses = (read_table(spark, root, "offense").select("offense_id", "offense_code").join(categories, "offense_code")
                .join(armed, "offense_id", "left"))
    suffered = (read_table(spark, root, "victim_offense").select("victim_id", "offense_id").join(offenses, "offense_id")
                .groupBy("victim_id", "offense_category_name").agg(F.bool_or("armed").alias("armed")))
    return (victims.join(marked("arrestee", "incident_id", "arrest"), "incident_id", "left")
            .join(marked("victim_injury", "victim_id", "injured"), "victim_id", "left")
            .join(relationships, "victim_id").join(suffered, "victim_id")
            .groupBy("relationship_id", "offense_category_name")
            .agg(F.count("*").alias("n_victims"), F.count("injured").alias("n_injured"), F.count("armed").alias("n_armed"),
                 F.count("arrest").alias("n_arrest"), F.median("age").alias("median_age")))


def crime_spikes(spark: SparkSession, root: str, first_week: str = FIRST_WEEK, last_week: str = LAST_WEEK,
                 least: int = 5, factor: float = 2.0) -> DataFrame:
    """Weeks in which an agency recorded at least ``least`` offenses of a category
    and more than ``factor`` times the mean of the eight weeks before, all of them
    within the period. Weeks are named by their Monday; weeks without offenses
    count as zero, and only weeks with offenses take up rows."""
    first, last = F.lit(first_week).cast("date"), F.lit(last_week).cast("date")
    incidents = (read_table(spark, root, "incident").groupBy("incident_id")
                 .agg(F.min("agency_id").alias("agency_id"), F.trunc(F.min("incident_date"), "week").alias("week"))
                 .where(F.col("week").between(first, last)))
    categories = (read_table(spark, root, "offense_type").select("offense_code", "offense_category_name")
                  .where(F.col("offense_category_name").isNotNull()).distinct())
    # Repeats go after the join, which has already brought an incident's rows together.
    offenses = (read_table(spark, root, "offense").select("incident_id", "offense_id", "offense_code")
                .join(incidents, "incident_id").distinct().join(categories, "offense_code"))
    counts = (offenses.groupBy("agency_id", "offense_category_name", "week").agg(F.count("*").alias("n_offenses"))
              .withColumn("number", F.datediff("week", first) / 7))
    before = Window.partitionBy("agency_id", "offense_category_name").orderBy("number").rangeBetween(-WEEKS_BEFORE, -1)
    return (counts.withColumn("mean_before", F.coalesce(F.sum("n_offenses").over(before), F.lit(0)) / WEEKS_BEFORE)
            .where((F.col("number") >= WEEKS_BEFORE) & (F.col("n_offenses") >= least)
                   & (F.col("n_offenses") > factor * F.col("mean_before")))
            .select("agency_id", "offense_category_name", "week", "n_offenses", "mean_before"))


AGENCY_CLEARANCE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT o.incident_id, t.offense_category_name FROM offense o JOIN offense_type t USING (offense_code)
           WHERE t.offense_category_name IS NOT NULL),
e AS (SELECT incident_id, coalesce(bool_or(cleared_except_id <> 9), false) AS exceptional FROM incident GROUP BY 1),
r AS (SELECT DISTINCT i.agency_id, i.incident_id, c.offense_category_name, e.exceptional,
             i.incident_id IN (SELECT incident_id FROM arrestee WHERE incident_id IS NOT NULL) AS arrest
      FROM incident i JOIN c USING (incident_id) JOIN e USING (incident_id)),
s AS (SELECT agency_id, offense_category_name, count(*) AS n_incidents, count(*) FILTER (arrest) AS n_arrest,
             count(*) FILTER (exceptional AND NOT arrest) AS n_exceptional FROM r GROUP BY 1, 2)
SELECT s.agency_id, trim(a.pub_agency_name) AS agency_name, offense_category_name, n_incidents, n_arrest, n_exceptional,
       (n_arrest + n_exceptional) / n_incidents AS clearance_rate,
       CASE WHEN population <> 0 THEN n_incidents * 100000 / population END AS incidents_per_100k
FROM s LEFT JOIN (SELECT DISTINCT agency_id, pub_agency_name, population FROM agencies) a USING (agency_id)
"""

STOLEN_PROPERTY_REPORT_SQL = """
WITH m AS (SELECT incident_id, CAST(date_trunc('month', min(incident_date)) AS DATE) AS month FROM incident
           GROUP BY 1 HAVING min(incident_date) IS NOT NULL),
i AS (SELECT m.month, d.prop_desc_id, d.property_value AS v, p.prop_loss_id AS loss
      FROM (SELECT DISTINCT * FROM property_desc) d JOIN (SELECT DISTINCT * FROM property) p USING (property_id)
      JOIN m USING (incident_id) WHERE p.prop_loss_id IN (5, 7))
SELECT month, i.prop_desc_id, any_value(t.prop_desc_name) AS item,
       count(*) FILTER (loss = 7) AS n_stolen, CAST(coalesce(sum(v) FILTER (loss = 7), 0) AS BIGINT) AS stolen_value,
       count(*) FILTER (loss = 5) AS n_recovered, CAST(coalesce(sum(v) FILTER (loss = 5), 0) AS BIGINT) AS recovered_value
FROM i LEFT JOIN (SELECT DISTINCT * FROM prop_desc_type) t USING (prop_desc_id) GROUP BY 1, 2
"""

VICTIM_RELATIONSHIP_REPORT_SQL = """
WITH v AS (SELECT DISTINCT victim_id, incident_id, CASE WHEN age_num IN ('BB', 'NB', 'NN', 'NS') THEN '0' ELSE trim(age_num) END AS a
           FROM victim),
k AS (SELECT DISTINCT r.relationship_id, t.offense_category_name, v.victim_id, v.incident_id,
             CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS SMALLINT) END AS age
      FROM v JOIN victim_offender_rel r USING (victim_id) JOIN victim_offense USING (victim_id)
      JOIN offense USING (offense_id) JOIN offense_type t USING (offense_code) WHERE t.offense_category_name IS NOT NULL),
w AS (SELECT DISTINCT victim_id, offense_category_name FROM victim_offense JOIN offense USING (offense_id)
      JOIN offense_type USING (offense_code) JOIN weapon USING (offense_id) JOIN weapon_type USING (weapon_id)
      WHERE weapon_name <> 'None')
SELECT relationship_id, offense_category_name, count(*) AS n_victims,
       count(*) FILTER (victim_id IN (SELECT victim_id FROM victim_injury)) AS n_injured,
       count(*) FILTER ((victim_id, offense_category_name) IN (SELECT (victim_id, offense_category_name) FROM w)) AS n_armed,
       count(*) FILTER (incident_id IN (SELECT incident_id FROM arrestee)) AS n_arrest,
       CAST(median(age) AS DOUBLE) AS median_age
FROM k GROUP BY 1, 2
"""

CRIME_SPIKES_SQL = """
WITH i AS (SELECT incident_id, min(agency_id) AS agency_id, CAST(date_trunc('week', min(incident_date)) AS DATE) AS week
           FROM incident GROUP BY 1),
o AS (SELECT agency_id, offense_category_name, week FROM (SELECT DISTINCT * FROM offense) JOIN i USING (incident_id)
      JOIN offense_type USING (offense_code)
      WHERE offense_category_name IS NOT NULL AND week BETWEEN DATE '2023-01-02' AND DATE '2023-12-25'),
d AS (SELECT agency_id, offense_category_name, CAST(w AS DATE) AS week
      FROM (SELECT DISTINCT agency_id, offense_category_name FROM o),
           generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2023-12-25', INTERVAL 7 DAY) s(w)),
n AS (SELECT d.*, count(o.week) AS n_offenses FROM d LEFT JOIN o USING (agency_id, offense_category_name, week) GROUP BY ALL),
m AS (SELECT *, avg(n_offenses) OVER b AS mean_before, count(*) OVER b AS n_before FROM n
      WINDOW b AS (PARTITION BY agency_id, offense_category_name ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT agency_id, offense_category_name, week, n_offenses, mean_before FROM m
WHERE n_before = 8 AND n_offenses >= 5 AND n_offenses > 2 * mean_before
"""
