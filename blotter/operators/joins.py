"""The joins behind incident documents: incidents to offenders, offenses to
their type names and weapons, weapons to their names.

Each child table is first reduced to the columns a join needs plus its row
key, then to distinct rows. Because rows sharing a row key are exact copies,
this equals dropping exact repeats of whole rows but shuffles far less.
Spark broadcasts a lookup (offense and weapon types) if its statistics show it to
be small; fact tables join on their ids by hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def as_timestamp(value) -> F.Column:
    """A zone-free timestamp literal from text such as '2023-01-31' or
    '2023-01-31 00:00:00'; a bare date means its midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def filter_period(df: DataFrame, start, end, column: str = "incident_date") -> DataFrame:
    """Rows with start <= column <= end, both bounds included; nulls drop out.
    The predicate reaches the Parquet scan as pushed filters."""
    c = F.col(column)
    return df.where((c >= as_timestamp(start)) & (c <= as_timestamp(end)))


def distinct_incidents(incident: DataFrame) -> DataFrame:
    """Incidents as distinct (incident_id, incident_date) pairs."""
    return incident.select("incident_id", "incident_date").distinct()


def offender_rows(offender: DataFrame) -> DataFrame:
    """Distinct (incident_id, offender_id, age_num) rows of offenders."""
    return offender.select("incident_id", "offender_id", "age_num").distinct()


def incident_offenders(incidents: DataFrame, offender: DataFrame) -> DataFrame:
    """Each incident paired with each of its offenders (inner join);
    incidents without offenders and offenders without incidents drop out."""
    return incidents.join(offender_rows(offender), "incident_id", "inner")


def offense_rows(offense: DataFrame) -> DataFrame:
    return offense.select("offense_id", "incident_id", "offense_code").distinct()


def weapon_rows(weapon: DataFrame) -> DataFrame:
    return weapon.select("offense_id", "weapon_id").distinct()


def decode_offense_types(offense: DataFrame, offense_type: DataFrame) -> DataFrame:
    """Offenses with their type name; codes match exactly (case and blanks
    matter) and offenses with an unknown code drop out."""
    names = offense_type.select("offense_code", "offense_name")
    return offense_rows(offense).join(names, "offense_code")


def offense_weapons(offense: DataFrame, weapon: DataFrame) -> DataFrame:
    """Each offense paired with each weapon row recorded for it."""
    return (offense_rows(offense).select("offense_id", "incident_id")
            .join(weapon_rows(weapon), "offense_id", "inner"))


def decode_weapon_types(weapon: DataFrame, weapon_type: DataFrame) -> DataFrame:
    """Distinct offense-weapon rows with the weapon name; unknown weapon ids drop out."""
    names = weapon_type.select("weapon_id", "weapon_name")
    return weapon_rows(weapon).join(names, "weapon_id")


def incident_offense_rows(incidents: DataFrame, offender: DataFrame, offense: DataFrame) -> DataFrame:
    """Every offender-offense combination of each incident (the fan-out the
    documents inherit)."""
    ids = incidents.select("incident_id").distinct()
    offenders = offender_rows(offender).select("incident_id", "offender_id")
    offenses = offense_rows(offense)
    return (ids.join(offenders, "incident_id").join(offenses, "incident_id")
            .select("incident_id", "offender_id", "offense_id", "offense_code"))
