"""Row-level views of an incident and its children: the single joins that
documents are made of, each on its own, and the fan-out profile that tells
how large each document will be.

Every job takes ``(spark, root)``, reads only the columns it needs (the scan
prunes the rest) and drops exact repeated rows through the child's row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import joins as J
from blotter.operators.nesting import collect_offenders as _collect_offenders
from blotter.operators.nesting import collect_offenses as _collect_offenses
from blotter.plans.documents import PERIOD_END, PERIOD_START, DocumentTables, pairs_for
from blotter.sources.extract import read_table


def filter_incident_period(spark: SparkSession, root: str, start=PERIOD_START,
                           end=PERIOD_END) -> DataFrame:
    """Incident rows dated within [start, end], both included; null dates
    drop out and repeated rows stay repeated."""
    incident = read_table(spark, root, "incident")
    return J.filter_period(incident, start, end).select(
        "incident_id", "agency_id", "incident_date", "submission_date", "cleared_except_id", "did")


def incident_offenders(spark: SparkSession, root: str) -> DataFrame:
    incidents = J.distinct_incidents(read_table(spark, root, "incident"))
    return (J.incident_offenders(incidents, read_table(spark, root, "offender"))
            .select("incident_id", "incident_date", "offender_id", "age_num"))


def incident_offense_rows(spark: SparkSession, root: str) -> DataFrame:
    return J.incident_offense_rows(read_table(spark, root, "incident"),
                                   read_table(spark, root, "offender"),
                                   read_table(spark, root, "offense"))


def decode_offense_types(spark: SparkSession, root: str) -> DataFrame:
    return (J.decode_offense_types(read_table(spark, root, "offense"),
                                   read_table(spark, root, "offense_type"))
            .select("offense_id", "incident_id", "offense_code", "offense_name"))


def offense_weapons(spark: SparkSession, root: str) -> DataFrame:
    return (J.offense_weapons(read_table(spark, root, "offense"), read_table(spark, root, "weapon"))
            .select("offense_id", "incident_id", "weapon_id"))


def decode_weapon_types(spark: SparkSession, root: str) -> DataFrame:
    return (J.decode_weapon_types(read_table(spark, root, "weapon"),
                                  read_table(spark, root, "weapon_type"))
            .select("offense_id", "weapon_id", "weapon_name"))


def offense_weapon_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct offense-weapon pair with both names, as documents show them."""
    return pairs_for(DocumentTables.read(spark, root)).distinct()


def collect_offenders(spark: SparkSession, root: str) -> DataFrame:
    offenders = read_table(spark, root, "offender").select("incident_id", "offender_id", "age_num")
    return _collect_offenders(offenders).select("incident_id", "offenders", "n_offenders")


def collect_offenses(spark: SparkSession, root: str) -> DataFrame:
    return (_collect_offenses(pairs_for(DocumentTables.read(spark, root)))
            .select("incident_id", "offenses", "n_pairs"))


def fanout(t: DocumentTables) -> DataFrame:
    """Per distinct incident_id: distinct offenders, named offense-weapon
    pairs, and their product (the entries each document array needs).
    Counts are aggregated per side before the one-to-one joins, and
    incidents without children keep zero counts."""
    ids = t.incident.select("incident_id").distinct()
    n_off = (t.offender.select("incident_id", "offender_id").distinct()
             .groupBy("incident_id").agg(F.count(F.lit(1)).alias("n_offenders")))
    n_pairs = (pairs_for(t).select("incident_id", "offense_id", "weapon_id").distinct()
               .groupBy("incident_id").agg(F.count(F.lit(1)).alias("n_pairs")))
    prof = ids.join(n_off, "incident_id", "left").join(n_pairs, "incident_id", "left")
    n_o = F.coalesce(F.col("n_offenders"), F.lit(0)).cast("bigint")
    n_p = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint")
    return prof.select("incident_id", n_o.alias("n_offenders"), n_p.alias("n_pairs"),
                       (n_o * n_p).alias("n_joined"))


def incident_fanout_profile(spark: SparkSession, root: str) -> DataFrame:
    return fanout(DocumentTables.read(spark, root))


def largest_documents(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` incidents needing the most joined entries; ties go to the
    smaller incident_id. The top-n is taken per partition before one small
    merge, so no stage sorts the whole profile."""
    top = (fanout(DocumentTables.read(spark, root))
           .orderBy(F.col("n_joined").desc(), F.col("incident_id").asc()).limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("n_joined").desc(), F.col("incident_id")))
    return top.select(rank.alias("rank"), "incident_id", "n_offenders", "n_pairs", "n_joined")


def late_incident_reports(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                          grace_days: int = 30) -> DataFrame:
    """Incidents dated in a reporting period but submitted more than
    ``grace_days`` after the period closed: the reports a documents build run
    at that point misses, and the reason to rebuild or merge documents later.
    One row per distinct (incident_id, agency_id, incident_date,
    submission_date), with the whole days between period end and submission."""
    incident = read_table(spark, root, "incident").select(
        "incident_id", "agency_id", "incident_date", "submission_date")
    cutoff = J.as_timestamp(end) + F.expr(f"INTERVAL {int(grace_days)} DAYS")
    late = J.filter_period(incident, start, end).where(F.col("submission_date") > cutoff).distinct()
    return late.withColumn("days_late", F.datediff(F.to_date("submission_date"), F.to_date(J.as_timestamp(end))))


def resubmitted_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents submitted more than once with different submission dates:
    how many distinct versions exist, the first and latest submission, and
    whether the clearance changed between versions. This is the input a
    merge by latest submission resolves."""
    incident = read_table(spark, root, "incident").distinct()
    versions = incident.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("submission_date").alias("first_submission"),
        F.max("submission_date").alias("last_submission"),
        # Values differ exactly when their bounds do, which takes no set of values for each incident.
        F.coalesce(F.min("cleared_except_id") < F.max("cleared_except_id"), F.lit(False)).alias("clearance_changed"))
    return versions.where(F.col("first_submission") < F.col("last_submission")).select(
        "incident_id", "n_versions", "first_submission", "last_submission", "clearance_changed")


# Oracle SQL (DuckDB) ---------------------------------------------------------

FILTER_INCIDENT_PERIOD_SQL = f"""
SELECT incident_id, agency_id, incident_date, submission_date, cleared_except_id, did
FROM incident WHERE incident_date BETWEEN TIMESTAMP '{PERIOD_START}' AND TIMESTAMP '{PERIOD_END}'
"""

INCIDENT_OFFENDERS_SQL = """
SELECT i.incident_id, i.incident_date, o.offender_id, o.age_num
FROM (SELECT DISTINCT incident_id, incident_date FROM incident) i
JOIN (SELECT DISTINCT * FROM offender) o ON o.incident_id = i.incident_id
"""

INCIDENT_OFFENSE_ROWS_SQL = """
SELECT i.incident_id, o.offender_id, f.offense_id, f.offense_code
FROM (SELECT DISTINCT incident_id FROM incident) i
JOIN (SELECT DISTINCT * FROM offender) o ON o.incident_id = i.incident_id
JOIN (SELECT DISTINCT * FROM offense) f ON f.incident_id = i.incident_id
"""

DECODE_OFFENSE_TYPES_SQL = """
SELECT o.offense_id, o.incident_id, o.offense_code, t.offense_name
FROM (SELECT DISTINCT * FROM offense) o JOIN offense_type t ON o.offense_code = t.offense_code
"""

OFFENSE_WEAPONS_SQL = """
SELECT o.offense_id, o.incident_id, w.weapon_id
FROM (SELECT DISTINCT * FROM offense) o JOIN (SELECT DISTINCT * FROM weapon) w
  ON o.offense_id = w.offense_id
"""

DECODE_WEAPON_TYPES_SQL = """
SELECT w.offense_id, w.weapon_id, t.weapon_name
FROM (SELECT DISTINCT offense_id, weapon_id FROM weapon) w JOIN weapon_type t
  ON w.weapon_id = t.weapon_id
"""

OFFENSE_WEAPON_NAMES_SQL = """
SELECT o.offense_id, o.incident_id, w.weapon_id, t.offense_name AS offense, wt.weapon_name AS weapon
FROM (SELECT DISTINCT * FROM offense) o JOIN offense_type t ON o.offense_code = t.offense_code
JOIN (SELECT DISTINCT * FROM weapon) w ON o.offense_id = w.offense_id
JOIN weapon_type wt ON w.weapon_id = wt.weapon_id
"""

COLLECT_OFFENDERS_SQL = """
SELECT incident_id,
  list({'offender_id': offender_id, 'age_num': age_num}
       ORDER BY offender_id NULLS FIRST, age_num NULLS FIRST) AS offenders,
  CAST(count(*) AS INTEGER) AS n_offenders
FROM (SELECT DISTINCT incident_id, offender_id, age_num FROM (SELECT DISTINCT * FROM offender))
GROUP BY incident_id
"""

COLLECT_OFFENSES_SQL = f"""
SELECT incident_id,
  list({{'offense': offense, 'weapon': {{'weapon': weapon}}}}
       ORDER BY offense NULLS FIRST, weapon NULLS FIRST) AS offenses,
  CAST(count(*) AS INTEGER) AS n_pairs
FROM ({OFFENSE_WEAPON_NAMES_SQL}) p
GROUP BY incident_id
"""

INCIDENT_FANOUT_PROFILE_SQL = f"""
WITH ids AS (SELECT DISTINCT incident_id FROM incident),
o AS (SELECT incident_id, count(*) AS n FROM (SELECT DISTINCT * FROM offender) GROUP BY incident_id),
p AS (SELECT incident_id, count(*) AS n FROM ({OFFENSE_WEAPON_NAMES_SQL}) x GROUP BY incident_id)
SELECT ids.incident_id, coalesce(o.n, 0) AS n_offenders, coalesce(p.n, 0) AS n_pairs,
       coalesce(o.n, 0) * coalesce(p.n, 0) AS n_joined
FROM ids LEFT JOIN o USING (incident_id) LEFT JOIN p USING (incident_id)
"""

LARGEST_DOCUMENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_joined DESC, incident_id) AS INTEGER) AS rank,
       incident_id, n_offenders, n_pairs, n_joined
FROM ({INCIDENT_FANOUT_PROFILE_SQL}) f
ORDER BY n_joined DESC, incident_id LIMIT 20
"""

LATE_INCIDENT_REPORTS_SQL = f"""
SELECT DISTINCT incident_id, agency_id, incident_date, submission_date,
       CAST(date_diff('day', DATE '{PERIOD_END[:10]}', CAST(submission_date AS DATE)) AS INTEGER) AS days_late
FROM incident
WHERE incident_date BETWEEN TIMESTAMP '{PERIOD_START}' AND TIMESTAMP '{PERIOD_END}'
  AND submission_date > TIMESTAMP '{PERIOD_END}' + INTERVAL 30 DAY
"""

RESUBMITTED_INCIDENTS_SQL = """
SELECT incident_id, count(*) AS n_versions, min(submission_date) AS first_submission,
       max(submission_date) AS last_submission, count(DISTINCT cleared_except_id) > 1 AS clearance_changed
FROM (SELECT DISTINCT * FROM incident)
GROUP BY incident_id
HAVING count(DISTINCT submission_date) > 1
"""
