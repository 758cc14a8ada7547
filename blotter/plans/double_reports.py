"""Finds events that were reported more than once under different incident ids.

Two reports describe the same event if state, offenses, offenders and victims are
equal and their days are at most one apart. Reports of equal content therefore
form a group as long as their days follow each other without a gap, and no pair of
reports has to be compared: only the different days of each content are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _entries(rows: DataFrame, key: str, *traits: Column) -> DataFrame:
    """The traits of each incident's rows as one sorted list; repeated rows count once."""
    return (rows.select("incident_id", key, F.struct(*traits).alias("entry")).distinct()
            .groupBy("incident_id").agg(F.array_sort(F.collect_list("entry")).alias("entries")))


def double_reports(incident: DataFrame, offense: DataFrame, offender: DataFrame, victim: DataFrame,
                   agencies: DataFrame) -> DataFrame:
    """One row for each report of an event that has several: ``incident_id``,
    ``group_id`` (the smallest incident id of the event) and ``n_reports``.

    Lists are compared in any order, nulls are equal and trailing blanks do not
    matter. Incidents without a day, an offense or a victim of stated age are
    too vague to compare and match nothing."""
    def text(column: str) -> Column:
        return F.rtrim(column).alias(column)

    offenses = _entries(offense, "offense_id", text("offense_code"), F.col("location_id"))
    offenders = _entries(offender, "offender_id", text("age_num"), text("sex_code"))
    victims = _entries(victim, "victim_id", F.col("victim_type_id"), text("age_num"), text("sex_code")) \
        .where(F.exists("entries", lambda e: e["age_num"].isNotNull()))
    states = agencies.groupBy("agency_id").agg(F.min(text("state_abbr")).alias("state"))
    reports = (incident.groupBy("incident_id").agg(F.min("agency_id").alias("agency_id"),
                                                   F.min("incident_date").cast("date").alias("day"))
               .where(F.col("day").isNotNull())
               .join(offenses.withColumnRenamed("entries", "offenses"), "incident_id")
               .join(victims.withColumnRenamed("entries", "victims"), "incident_id")
               .join(offenders.withColumnRenamed("entries", "offenders"), "incident_id", "left")
               .join(states, "agency_id", "left"))
    content = F.to_json(F.struct("state", "offenses", "offenders", "victims"), {"ignoreNullFields": "false"})
    reports = reports.select("incident_id", "day", F.sha2(content, 256).alias("content"))

    days = reports.groupBy("content", "day").agg(F.min("incident_id").alias("first"), F.count("*").alias("n"))
    by_day = Window.partitionBy("content").orderBy("day")
    gap = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > 1, F.lit(False)).cast("int")
    event = Window.partitionBy("content", "event")
    groups = (days.withColumn("gap", gap).withColumn("event", F.sum("gap").over(by_day))
              .select("content", "day", F.min("first").over(event).alias("group_id"), F.sum("n").over(event).alias("n_reports"))
              .where(F.col("n_reports") > 1))
    return reports.join(groups, ["content", "day"]).select("incident_id", "group_id", "n_reports")


DOUBLE_REPORTS_SQL = """
WITH RECURSIVE o AS (SELECT incident_id, list_sort(list((rtrim(offense_code, ' '), location_id))) AS offenses
                     FROM (SELECT DISTINCT * FROM offense) GROUP BY 1),
f AS (SELECT incident_id, list_sort(list((rtrim(age_num, ' '), rtrim(sex_code, ' ')))) AS offenders
      FROM (SELECT DISTINCT * FROM offender) GROUP BY 1),
v AS (SELECT incident_id, list_sort(list((victim_type_id, rtrim(age_num, ' '), rtrim(sex_code, ' ')))) AS victims
      FROM (SELECT DISTINCT * FROM victim) GROUP BY 1 HAVING count(age_num) > 0),
i AS (SELECT incident_id, min(agency_id) AS agency_id, CAST(min(incident_date) AS DATE) AS day FROM incident GROUP BY 1),
r AS (SELECT incident_id, day, CAST((rtrim(state_abbr, ' '), offenses, offenders, victims) AS VARCHAR) AS content
      FROM i JOIN o USING (incident_id) JOIN v USING (incident_id) LEFT JOIN f USING (incident_id)
      LEFT JOIN (SELECT DISTINCT agency_id, state_abbr FROM agencies) USING (agency_id) WHERE day IS NOT NULL),
l AS (SELECT a.incident_id AS a, b.incident_id AS b FROM r a JOIN r b USING (content)
      WHERE abs(date_diff('day', a.day, b.day)) <= 1),
c AS (SELECT a, b FROM l UNION SELECT c.a, l.b FROM c JOIN l ON c.b = l.a)
SELECT a AS incident_id, min(b) AS group_id, count(*) AS n_reports FROM c GROUP BY 1 HAVING count(*) > 1
"""
