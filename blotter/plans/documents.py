"""Incident documents: one nested document per incident of a reporting
period, listing its offenders and its offense-weapon pairs.

Plan (all built-in operators, no Python in the hot path):

1. Scan incidents with the period pushed into the Parquet reader and keep
   distinct (incident_id, incident_date).
2. Semi-join offenders and offenses to those incident ids before anything
   else, so later stages only see the period's rows.
3. Decode offense codes and weapon ids by joins with the lookups; join
   offenses to weapon rows on offense_id.
4. Gather offenders and pairs per incident on their own (partial
   aggregation before the shuffle on incident_id), join the three
   incident-keyed sides one-to-one, and expand the m*k entries in the row.

Functions named after a job take ``(spark, root)`` where ``root`` holds one
Parquet folder per table; the others take and return DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.json import JSON_OPTIONS, STORE_OPTIONS, to_json_text
from blotter.functions.text import parse_digits
from blotter.operators.joins import filter_period
from blotter.operators.nesting import (OFFENDERS_TYPE, OFFENSES_TYPE, cross_arrays,
                                       gather_offenders, gather_offenses, offense_entry)
from blotter.session import fresh_dir, work_dir
from blotter.sources.documents import (append_documents, read_document_text,
                                       read_documents)
from blotter.sources.extract import read_table

# The default reporting period: January 2023, with a
# bare end date that means midnight of 31 January.
PERIOD_START = "2023-01-01 00:00:00"
PERIOD_END = "2023-01-31 00:00:00"

DOCUMENT_SCHEMA = (f"incident_id bigint, incident_date timestamp_ntz, "
                   f"offenders {OFFENDERS_TYPE}, offenses {OFFENSES_TYPE}")


@dataclass
class DocumentTables:
    incident: DataFrame
    offender: DataFrame
    offense: DataFrame
    offense_type: DataFrame
    weapon: DataFrame
    weapon_type: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> DocumentTables:
        return cls(*(read_table(spark, root, n) for n in
                     ("incident", "offender", "offense", "offense_type", "weapon", "weapon_type")))


def period_incidents(t: DocumentTables, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Distinct (incident_id, incident_date) of incidents dated in the period."""
    return (filter_period(t.incident.select("incident_id", "incident_date"), start, end)
            .distinct())


def pairs_for(t: DocumentTables, ids: DataFrame | None = None) -> DataFrame:
    """Named offense-weapon pairs (offense_id, incident_id, weapon_id,
    offense, weapon), restricted to the incident ids given."""
    offense = t.offense.select("offense_id", "incident_id", "offense_code")
    if ids is not None:
        offense = offense.join(ids, "incident_id", "left_semi")
    named = offense.join(t.offense_type.select("offense_code", "offense_name"),
                        "offense_code")
    with_weapon = named.join(t.weapon.select("offense_id", "weapon_id"), "offense_id")
    decoded = with_weapon.join(t.weapon_type.select("weapon_id", "weapon_name"),
                          "weapon_id")
    return decoded.select("offense_id", "incident_id", "weapon_id",
                          F.col("offense_name").alias("offense"),
                          F.col("weapon_name").alias("weapon"))


def offenders_for(t: DocumentTables, ids: DataFrame | None = None) -> DataFrame:
    offender = t.offender.select("incident_id", "offender_id", "age_num")
    if ids is not None:
        offender = offender.join(ids, "incident_id", "left_semi")
    return offender


def build_documents(t: DocumentTables, incidents: DataFrame) -> DataFrame:
    """One document per row of ``incidents`` (incident_id, incident_date and
    any extra columns) that has at least one offender and one pair. Both
    arrays hold all m*k joined entries, repeats kept."""
    ids = incidents.select("incident_id").distinct()
    offenders = gather_offenders(offenders_for(t, ids), age_width=3)
    offenses = gather_offenses(pairs_for(t, ids))
    joined = incidents.join(offenders, "incident_id").join(offenses, "incident_id")
    o, p = cross_arrays(F.col("offenders"), F.col("offenses"))
    extra = [c for c in incidents.columns if c not in ("incident_id", "incident_date")]
    # New names first: inside a lambda, Spark would take "offenders" for the new column.
    return joined.select(*extra, "incident_id", "incident_date", o.alias("all_offenders"), p.alias("all_offenses")) \
        .withColumnsRenamed({"all_offenders": "offenders", "all_offenses": "offenses"})


def documents(t: DocumentTables, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return build_documents(t, period_incidents(t, start, end))


def default_store(spark: SparkSession, name: str = "incident_documents") -> str:
    """The document collection under the shared work folder."""
    return f"{work_dir(spark)}/{name}"


# Jobs ------------------------------------------------------------------------

def incident_documents(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                       store: str | None = None) -> DataFrame:
    """Build the period's documents and append them to the document store
    (one record each, no document id, so a rerun appends them again).
    Returns the documents built by this run."""
    docs = documents(DocumentTables.read(spark, root), start, end).persist()
    append_documents(docs, store or default_store(spark))
    return docs


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Both arrays as JSON text plus ``incident_json``, the whole row as JSON
    with the arrays encoded twice, as a JDBC read of the database's JSON
    columns hands them to Spark."""
    flat = docs.select("incident_id", "incident_date",
                       to_json_text("offenders").alias("offenders"),
                       to_json_text("offenses").alias("offenses"))
    row = F.struct("incident_id", "incident_date", "offenders", "offenses")
    return flat.withColumn("incident_json", F.to_json(row, JSON_OPTIONS))


def incident_documents_flat(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                            store: str | None = None) -> DataFrame:
    """The period's documents with JSON-text arrays and an ``incident_json``
    column, appended to the store (one record per row)."""
    flat = flatten_documents(documents(DocumentTables.read(spark, root), start, end)).persist()
    append_documents(flat, store or default_store(spark, "incident_documents_flat"))
    return flat


def distinct_documents(t: DocumentTables, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Documents in the sample's shape: each offender once (smallest numeric
    age when an offender has several rows), each distinct offense-weapon pair
    once, ages as integers, the date without its time."""
    incidents = period_incidents(t, start, end)
    ids = incidents.select("incident_id").distinct()
    per_offender = (offenders_for(t, ids)
                    .groupBy("incident_id", "offender_id")
                    .agg(F.min(parse_digits("age_num", "int")).alias("age_num")))
    offenders = (per_offender.groupBy("incident_id")
                 .agg(F.sort_array(F.collect_list(F.struct("offender_id", "age_num")))
                      .alias("offenders")))
    offenses = gather_offenses(pairs_for(t, ids))
    dated = (incidents.select("incident_id", F.to_date("incident_date").alias("incident_date"))
             .distinct())
    return (dated.join(offenders, "incident_id").join(offenses, "incident_id")
            .select("incident_id", "incident_date", "offenders", "offenses"))


def incident_documents_distinct(spark: SparkSession, root: str, start=PERIOD_START,
                                end=PERIOD_END) -> DataFrame:
    return distinct_documents(DocumentTables.read(spark, root), start, end)


def incident_document_json(spark: SparkSession, root: str, start=PERIOD_START,
                           end=PERIOD_END) -> DataFrame:
    """Each document as one JSON text the way the database's row-to-JSON
    writes it: null fields kept, whole-second zone-free timestamps."""
    docs = documents(DocumentTables.read(spark, root), start, end)
    doc = F.struct("incident_id", "incident_date", "offenders", "offenses")
    return docs.select("incident_id", F.to_json(doc, JSON_OPTIONS).alias("incident_json"))


def write_incident_documents(spark: SparkSession, root: str, start=PERIOD_START,
                             end=PERIOD_END, copies: int = 2) -> DataFrame:
    """Append the documents ``copies`` times to a new JSON-lines folder and
    return what the folder holds: one row per stored document with its text
    and how many stored documents carry its incident_id."""
    docs = documents(DocumentTables.read(spark, root), start, end).persist()
    target = fresh_dir(spark, "documents")
    for _ in range(copies):
        append_documents(docs, target)
    docs.unpersist()
    stored = read_document_text(spark, target).select(
        F.get_json_object("doc_json", "$.incident_id").cast("bigint").alias("incident_id"),
        "doc_json")
    copies = stored.groupBy("incident_id").agg(F.count(F.lit(1)).alias("n_copies"))
    return stored.join(copies, "incident_id").select("incident_id", "doc_json", "n_copies")


def _stored_once(spark: SparkSession, root: str, start, end) -> str:
    docs = documents(DocumentTables.read(spark, root), start, end)
    target = fresh_dir(spark, "documents")
    append_documents(docs, target)
    return target


def _entries_in_order(df: DataFrame) -> DataFrame:
    """Put inferred object fields back into document order and types."""
    return df.select(
        F.col("incident_id").cast("bigint").alias("incident_id"),
        F.to_timestamp_ntz("incident_date").alias("incident_date"),
        F.transform("offenders", lambda e: F.struct(
            e["offender_id"].cast("bigint").alias("offender_id"),
            e["age_num"].cast("string").alias("age_num"))).alias("offenders"),
        F.transform("offenses", lambda e: offense_entry(
            e["offense"].cast("string"), e["weapon"]["weapon"].cast("string"))).alias("offenses"))


def read_stored_documents(spark: SparkSession, root: str, start=PERIOD_START,
                          end=PERIOD_END) -> DataFrame:
    """Write the documents once, read the collection back with the schema
    inferred from the documents themselves, and return the nested rows."""
    target = _stored_once(spark, root, start, end)
    return _entries_in_order(read_documents(spark, target))


def preview_documents(spark: SparkSession, root: str, n: int = 20, start=PERIOD_START,
                      end=PERIOD_END) -> DataFrame:
    """The ``n`` stored documents with the smallest incident_id."""
    target = _stored_once(spark, root, start, end)
    stored = read_documents(spark, target, schema=DOCUMENT_SCHEMA)
    return stored.orderBy("incident_id", "incident_date").limit(n)


def parse_documents(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Parse the JSON-text arrays of the flat documents (ages as text, so
    padding survives) and return one row per array entry with its 1-based
    position."""
    flat = flatten_documents(documents(DocumentTables.read(spark, root), start, end))
    parsed = flat.select("incident_id",
                         F.from_json("offenders", OFFENDERS_TYPE).alias("o"),
                         F.from_json("offenses", OFFENSES_TYPE).alias("p"))
    # Both arrays leave a document in one pass; two passes would build every document twice.
    no_id, no_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    offenders = F.transform("o", lambda e, i: _flat_entry("offender", i, e["offender_id"], e["age_num"], no_text, no_text))
    offenses = F.transform("p", lambda e, i: _flat_entry("offense", i, no_id, no_text, e["offense"], e["weapon"]["weapon"]))
    return parsed.select("incident_id", F.inline(F.concat(offenders, offenses)))


def _flat_entry(kind: str, index: Column, offender_id: Column, age_num: Column, offense: Column, weapon: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), (index + 1).alias("pos"), offender_id.alias("offender_id"),
                    age_num.alias("age_num"), offense.alias("offense"), weapon.alias("weapon"))


def _schema_paths(dtype, prefix: str = ""):
    """(path, type) for every field of a nested schema; [] marks array elements."""
    from pyspark.sql import types as T
    out = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            out.append((path, _type_word(f.dataType)))
            out.extend(_schema_paths(f.dataType, path))
    elif isinstance(dtype, T.ArrayType):
        out.extend(_schema_paths(dtype.elementType, prefix + "[]"))
    return out


def _type_word(dtype) -> str:
    from pyspark.sql import types as T
    if isinstance(dtype, T.ArrayType):
        return "array"
    if isinstance(dtype, T.StructType):
        return "struct"
    return dtype.simpleString()


def document_schema(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Write the documents once, read them with an inferred schema (dates
    left as text) and list every field path with its type and the number of
    documents read."""
    target = _stored_once(spark, root, start, end)
    stored = read_documents(spark, target)
    paths = _schema_paths(stored.schema)
    entries = F.array(*[F.struct(F.lit(p).alias("path"), F.lit(t).alias("data_type"))
                        for p, t in paths])
    return (stored.agg(F.count(F.lit(1)).alias("n_docs"))
            .select(F.explode(entries).alias("f"), "n_docs")
            .select("f.path", "f.data_type", "n_docs"))


def month_incidents(t: DocumentTables, year: int) -> DataFrame:
    """Incidents of each month of ``year`` with their month number. A month's
    period runs from its first day to its last day at midnight, both
    included, so later times on a month's last day fall in no period."""
    d = F.col("incident_date")
    last_midnight = F.to_timestamp_ntz(F.last_day(d).cast("string"))
    inc = filter_period(t.incident.select("incident_id", "incident_date"),
                        f"{year}-01-01 00:00:00", f"{year}-12-31 00:00:00")
    return (inc.where(d <= last_midnight)
            .select(F.month(d).alias("month"), "incident_id", "incident_date").distinct())


def incident_documents_by_month(spark: SparkSession, root: str, year: int = 2023,
                                target: str | None = None) -> DataFrame:
    """Documents for every month of ``year`` in one pass, written to a folder
    partitioned by month; returns the written documents."""
    t = DocumentTables.read(spark, root)
    docs = build_documents(t, month_incidents(t, year))
    target = target or fresh_dir(spark, "documents-by-month")
    docs.write.mode("errorifexists").partitionBy("month").options(**STORE_OPTIONS).json(target)
    stored = read_documents(spark, target, schema=DOCUMENT_SCHEMA + ", month int")
    return stored.select("month", "incident_id", "incident_date", "offenders", "offenses")


# Oracle SQL (DuckDB) over the extract's tables -----------------------------

DOCUMENT_ROWS_SQL = """
WITH inc AS (
  SELECT DISTINCT incident_id, incident_date FROM incident
  WHERE incident_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'),
off AS (SELECT DISTINCT * FROM offender),
ofs AS (SELECT DISTINCT * FROM offense),
wpn AS (SELECT DISTINCT * FROM weapon),
pairs AS (
  SELECT o.incident_id, t.offense_name AS offense, wt.weapon_name AS weapon
  FROM ofs o JOIN offense_type t ON o.offense_code = t.offense_code
  JOIN wpn w ON o.offense_id = w.offense_id
  JOIN weapon_type wt ON w.weapon_id = wt.weapon_id)
SELECT i.incident_id, i.incident_date,
  list({{'offender_id': f.offender_id,
        'age_num': CASE WHEN length(f.age_num) < 3 THEN rpad(f.age_num, 3, ' ') ELSE f.age_num END}}
       ORDER BY f.offender_id NULLS FIRST,
                CASE WHEN length(f.age_num) < 3 THEN rpad(f.age_num, 3, ' ') ELSE f.age_num END NULLS FIRST)
    AS offenders,
  list({{'offense': p.offense, 'weapon': {{'weapon': p.weapon}}}}
       ORDER BY p.offense NULLS FIRST, p.weapon NULLS FIRST) AS offenses
FROM inc i JOIN off f ON f.incident_id = i.incident_id
JOIN pairs p ON p.incident_id = i.incident_id
GROUP BY i.incident_id, i.incident_date
"""

INCIDENT_DOCUMENTS_SQL = DOCUMENT_ROWS_SQL.format(start=PERIOD_START, end=PERIOD_END)

INCIDENT_DOCUMENT_JSON_SQL = f"""
SELECT incident_id, CAST(to_json({{'incident_id': incident_id,
  'incident_date': strftime(incident_date, '%Y-%m-%dT%H:%M:%S'),
  'offenders': offenders, 'offenses': offenses}}) AS VARCHAR) AS incident_json
FROM ({INCIDENT_DOCUMENTS_SQL}) d
"""

INCIDENT_DOCUMENTS_FLAT_SQL = f"""
SELECT incident_id, incident_date, offenders, offenses,
  CAST(to_json({{'incident_id': incident_id,
    'incident_date': strftime(incident_date, '%Y-%m-%dT%H:%M:%S'),
    'offenders': offenders, 'offenses': offenses}}) AS VARCHAR) AS incident_json
FROM (SELECT incident_id, incident_date, CAST(to_json(offenders) AS VARCHAR) AS offenders,
             CAST(to_json(offenses) AS VARCHAR) AS offenses
      FROM ({INCIDENT_DOCUMENTS_SQL}) d) f
"""

INCIDENT_DOCUMENTS_DISTINCT_SQL = f"""
WITH inc AS (
  SELECT DISTINCT incident_id, CAST(incident_date AS DATE) AS incident_date FROM incident
  WHERE incident_date BETWEEN TIMESTAMP '{PERIOD_START}' AND TIMESTAMP '{PERIOD_END}'),
off AS (
  SELECT incident_id, offender_id,
         min(CASE WHEN regexp_full_match(trim(age_num), '[0-9]+')
                  THEN TRY_CAST(trim(age_num) AS INTEGER) END) AS age_num
  FROM offender GROUP BY incident_id, offender_id),
offs AS (
  SELECT incident_id, list({{'offender_id': offender_id, 'age_num': age_num}}
                           ORDER BY offender_id) AS offenders
  FROM off WHERE incident_id IN (SELECT incident_id FROM inc) GROUP BY incident_id),
pairs AS (
  SELECT DISTINCT o.incident_id, o.offense_id, w.weapon_id,
         t.offense_name AS offense, wt.weapon_name AS weapon
  FROM offense o JOIN offense_type t ON o.offense_code = t.offense_code
  JOIN weapon w ON o.offense_id = w.offense_id
  JOIN weapon_type wt ON w.weapon_id = wt.weapon_id),
pl AS (
  SELECT incident_id, list({{'offense': offense, 'weapon': {{'weapon': weapon}}}}
                           ORDER BY offense NULLS FIRST, weapon NULLS FIRST) AS offenses
  FROM pairs WHERE incident_id IN (SELECT incident_id FROM inc) GROUP BY incident_id)
SELECT i.incident_id, i.incident_date, offs.offenders, pl.offenses
FROM inc i JOIN offs USING (incident_id) JOIN pl USING (incident_id)
"""

INCIDENT_DOCUMENTS_BY_MONTH_SQL = """
WITH inc AS (
  SELECT DISTINCT month(incident_date) AS month, incident_id, incident_date FROM incident
  WHERE year(incident_date) = 2023
    AND incident_date <= CAST(last_day(incident_date) AS TIMESTAMP)),
off AS (SELECT DISTINCT * FROM offender),
ofs AS (SELECT DISTINCT * FROM offense),
wpn AS (SELECT DISTINCT * FROM weapon),
pairs AS (
  SELECT o.incident_id, t.offense_name AS offense, wt.weapon_name AS weapon
  FROM ofs o JOIN offense_type t ON o.offense_code = t.offense_code
  JOIN wpn w ON o.offense_id = w.offense_id
  JOIN weapon_type wt ON w.weapon_id = wt.weapon_id)
SELECT i.month, i.incident_id, i.incident_date,
  list({'offender_id': f.offender_id,
        'age_num': CASE WHEN length(f.age_num) < 3 THEN rpad(f.age_num, 3, ' ') ELSE f.age_num END}
       ORDER BY f.offender_id NULLS FIRST,
                CASE WHEN length(f.age_num) < 3 THEN rpad(f.age_num, 3, ' ') ELSE f.age_num END NULLS FIRST)
    AS offenders,
  list({'offense': p.offense, 'weapon': {'weapon': p.weapon}}
       ORDER BY p.offense NULLS FIRST, p.weapon NULLS FIRST) AS offenses
FROM inc i JOIN off f ON f.incident_id = i.incident_id
JOIN pairs p ON p.incident_id = i.incident_id
GROUP BY i.month, i.incident_id, i.incident_date
"""

PREVIEW_DOCUMENTS_SQL = f"""
SELECT * FROM ({INCIDENT_DOCUMENTS_SQL}) d ORDER BY incident_id, incident_date LIMIT 20
"""

PARSE_DOCUMENTS_SQL = f"""
WITH d AS ({INCIDENT_DOCUMENTS_SQL})
SELECT incident_id, 'offender' AS kind, CAST(pos AS INTEGER) AS pos, e.offender_id,
       e.age_num, CAST(NULL AS VARCHAR) AS offense, CAST(NULL AS VARCHAR) AS weapon
FROM (SELECT incident_id, unnest(offenders) AS e,
             unnest(range(1, len(offenders) + 1)) AS pos FROM d) a
UNION ALL
SELECT incident_id, 'offense', CAST(pos AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       e.offense, e.weapon.weapon
FROM (SELECT incident_id, unnest(offenses) AS e,
             unnest(range(1, len(offenses) + 1)) AS pos FROM d) b
"""
