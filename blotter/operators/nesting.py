"""Gather child rows into per-parent arrays and build nested documents.

The database query behind the documents joins offenders and offense-weapon
pairs before grouping, so an incident with m offenders and k pairs yields m*k
joined rows and both arrays hold m*k entries. Shuffling m*k rows per incident
is wasteful: here each side is gathered on its own (m and k rows shuffled by
incident_id, after map-side partial aggregation), the two arrays meet in a
one-to-one join, and the m*k entries are produced inside the row with
higher-order array functions. The result is the same multiset, sorted so that
it repeats from run to run.

Exact repeated child rows are dropped inside the same aggregation: entries
carry the child's row key, so ``collect_set`` removes exactly the copies,
and the key is projected away afterwards. No separate ``distinct`` shuffle is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.json import build_object
from blotter.functions.text import pad_to

OFFENDERS_TYPE = "array<struct<offender_id:bigint,age_num:string>>"
OFFENSES_TYPE = "array<struct<offense:string,weapon:struct<weapon:string>>>"


def offender_entry(age_width: int | None = 3) -> Column:
    """{offender_id, age_num}; with ``age_width`` the stored text is padded
    like a CHAR column (longer text and null unchanged)."""
    age = pad_to("age_num", age_width) if age_width else F.col("age_num")
    return build_object(offender_id="offender_id", age_num=age)


def offense_entry(offense="offense", weapon="weapon") -> Column:
    """{offense, weapon: {weapon}}."""
    return build_object(offense=offense, weapon=build_object(weapon=weapon))


def gather_offenders(offenders: DataFrame, age_width: int | None = 3) -> DataFrame:
    """(incident_id, offenders): distinct offender entries of each incident,
    sorted by offender_id then age_num, nulls first."""
    entries = F.collect_set(offender_entry(age_width))
    return (offenders.groupBy("incident_id")
            .agg(F.sort_array(entries).alias("offenders")))


def gather_offenses(pairs: DataFrame) -> DataFrame:
    """(incident_id, offenses): one entry per distinct (offense_id, weapon_id)
    pair, sorted by offense then weapon, nulls first. Two offenses that look
    alike stay two entries."""
    keyed = F.struct("offense_id", "weapon_id", "offense", "weapon")
    entries = F.collect_set(keyed)
    named = F.transform(entries, lambda e: offense_entry(e["offense"], e["weapon"]))
    return (pairs.groupBy("incident_id")
            .agg(F.sort_array(named).alias("offenses")))


def collect_offenders(offenders: DataFrame) -> DataFrame:
    """(incident_id, offenders, n_offenders) with age_num as stored."""
    g = gather_offenders(offenders, age_width=None)
    return g.withColumn("n_offenders", F.size("offenders"))


def collect_offenses(pairs: DataFrame) -> DataFrame:
    """(incident_id, offenses, n_pairs)."""
    g = gather_offenses(pairs)
    return g.withColumn("n_pairs", F.size("offenses"))


def repeat_each(arr: Column, times: Column) -> Column:
    """[a, b] with each entry repeated 2 times -> [a, a, b, b]."""
    return F.flatten(F.transform(arr, lambda x: F.array_repeat(x, times)))


def cross_arrays(offenders: Column, offenses: Column) -> tuple[Column, Column]:
    """The two arrays of the m*k joined rows; sorted arrays stay sorted."""
    m, k = F.size(offenders), F.size(offenses)
    return repeat_each(offenders, k), repeat_each(offenses, m)


def nest_children(parents: DataFrame, children: DataFrame, key: str, name: str, entry: Column,
                  identity: tuple[str, ...] = ()) -> DataFrame:
    """``parents`` with an array column ``name``: one ``entry`` per child row that
    shares their ``key``, sorted, and empty for parents without children.

    Children are gathered by their own parent before they meet it, so levels are
    nested from the bottom up and no branch multiplies the rows of another.
    Copies of a child count once: rows are the same child if they agree in
    ``identity``, columns that the entry itself lacks, and in the entry.
    """
    gathered = F.collect_set(F.struct(entry.alias("entry"), *identity))
    arrays = children.groupBy(key).agg(
        F.sort_array(F.transform(gathered, lambda child: child["entry"])).alias(name))
    empty = F.array().cast(arrays.schema[name].dataType)
    return parents.join(arrays, key, "left").withColumn(name, F.coalesce(name, empty))
