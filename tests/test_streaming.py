"""Streaming jobs on small made-up arrivals: documents kept current across a
stop and restart, and per-row validation with exactly-once output."""

import datetime as dt
import os

from blotter.catalog import EXTRACT
from blotter.plans.documents import DocumentTables, documents
from blotter.streaming.documents import DocumentStream
from blotter.streaming.validation import run_validation, validation_counts

SCHEMAS = {
    "incident": "incident_id bigint, incident_date timestamp_ntz",
    "offender": "incident_id bigint, offender_id bigint, age_num string",
    "offense": "offense_id bigint, incident_id bigint, offense_code string",
    "weapon": "offense_id bigint, weapon_id bigint",
}


def _land(spark, root, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
        os.path.join(root, "landing", table))


def test_documents_stay_current_across_restart(spark, tmp_path):
    root = str(tmp_path)
    day = dt.datetime(2023, 1, 5)
    lookups = {"offense_type": spark.createDataFrame([("A", "Assault")], "offense_code string, offense_name string"),
               "weapon_type": spark.createDataFrame([(1, "Knife")], "weapon_id bigint, weapon_name string")}
    schemas = {t: spark.createDataFrame([], s).schema for t, s in SCHEMAS.items()}
    landing = {t: os.path.join(root, "landing", t) for t in SCHEMAS}

    # First arrivals: incident 1 is complete, incident 2 lacks its weapon;
    # a weapon row arrives before its offense (incident 3).
    _land(spark, root, "incident", [(1, day), (2, day), (3, day)])
    _land(spark, root, "offender", [(1, 10, "25"), (2, 20, "30"), (3, 30, None)])
    _land(spark, root, "offense", [(100, 1, "A"), (200, 2, "A")])
    _land(spark, root, "weapon", [(100, 1), (300, 1)])
    job = DocumentStream(spark, landing, schemas, lookups, os.path.join(root, "job"))
    job.run(max_files_per_trigger=1)
    assert sorted(r.incident_id for r in job.current().collect()) == [1]

    # After a stop: the missing rows, a second offender for incident 1 and a
    # repeated offender row arriving in a later batch.
    _land(spark, root, "weapon", [(200, 1)])
    _land(spark, root, "offense", [(300, 3, "A")])
    _land(spark, root, "offender", [(1, 11, "40"), (1, 10, "25")])
    restarted = DocumentStream(spark, landing, schemas, lookups, os.path.join(root, "job"))
    restarted.run(max_files_per_trigger=2)
    current = sorted(restarted.current().collect(), key=lambda r: r.incident_id)

    batch = DocumentTables(*(spark.read.parquet(landing[t]) if t in landing else lookups[t]
                             for t in ("incident", "offender", "offense", "offense_type", "weapon", "weapon_type")))
    expected = sorted(documents(batch).collect(), key=lambda r: r.incident_id)
    assert [r.incident_id for r in current] == [1, 2, 3]
    assert current == expected
    assert len(current[0].offenders) == 2


def test_validation_stream_is_exactly_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = "weapon_id bigint, offense_id bigint"
    df = spark.createDataFrame([(1, 10), (None, 11), (2, None)], schema)
    df.coalesce(1).write.parquet(os.path.join(landing, "weapon"))
    schemas = {"weapon": df.schema}
    run_validation(spark, landing, out, schemas)
    run_validation(spark, landing, out, schemas)  # nothing new: nothing repeated
    spark.createDataFrame([(3, 12)], schema).write.mode("append").parquet(os.path.join(landing, "weapon"))
    run_validation(spark, landing, out, schemas)
    got = {r.outcome: r.n_rows for r in validation_counts(spark, out, ["weapon"]).collect()}
    assert got == {"good": 2, "not_null": 2}
    assert EXTRACT["weapon"].not_null == ["weapon_id", "offense_id"]
