"""Document semantics on a handful of made-up incidents.

Incidents 1-8 cover the fan-out of offenders times offense-weapon pairs,
both period bounds, a null age, an offense without a weapon, an incident
without an offender, a null date, and two look-alike offenses.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from blotter.plans.documents import (DocumentTables, distinct_documents, documents,
                                     flatten_documents, parse_documents)

T0 = dt.datetime(2023, 1, 1)


def _tables(spark):
    ts = lambda s: dt.datetime.fromisoformat(s) if s else None
    incident = spark.createDataFrame([
        (1, ts("2023-01-05 00:00:00")), (2, ts("2023-01-31 00:00:00")), (3, ts("2023-01-31 00:00:01")),
        (4, ts("2023-01-10 00:00:00")), (5, ts("2023-01-11 00:00:00")), (6, ts("2023-01-01 00:00:00")),
        (7, None), (8, ts("2023-01-12 00:00:00")), (8, ts("2023-01-12 00:00:00")),
    ], "incident_id bigint, incident_date timestamp_ntz")
    offender = spark.createDataFrame([
        (1, 11, "25"), (1, 12, "30 "), (2, 21, None), (3, 31, "40"), (4, 41, "22"),
        (6, 61, "NS"), (7, 71, "35"), (8, 81, "19"), (8, 81, "19"),
    ], "incident_id bigint, offender_id bigint, age_num string")
    offense = spark.createDataFrame([
        (101, 1, "A"), (102, 1, "B"), (201, 2, "A"), (301, 3, "A"), (401, 4, "A"), (501, 5, "A"),
        (601, 6, "A"), (602, 6, "B"), (701, 7, "A"), (801, 8, "A"), (802, 8, "A"),
    ], "offense_id bigint, incident_id bigint, offense_code string")
    offense_type = spark.createDataFrame([("A", "Assault"), ("B", "Burglary")],
                                         "offense_code string, offense_name string")
    weapon = spark.createDataFrame([
        (101, 1), (102, 2), (201, 1), (201, 2), (301, 1), (501, 1), (601, 1), (701, 1),
        (801, 1), (802, 1), (802, 1),
    ], "offense_id bigint, weapon_id bigint")
    weapon_type = spark.createDataFrame([(1, "Knife"), (2, "Handgun")], "weapon_id bigint, weapon_name string")
    return DocumentTables(incident, offender, offense, offense_type, weapon, weapon_type)


@pytest.fixture(scope="module")
def docs(spark):
    rows = documents(_tables(spark)).collect()
    return {r.incident_id: r for r in rows}


def test_documents_cover_expected_incidents(docs):
    assert sorted(docs) == [1, 2, 6, 8]


@pytest.mark.parametrize("incident,m_k", [(1, 4), (2, 2), (6, 1), (8, 2)])
def test_both_arrays_hold_all_joined_rows(docs, incident, m_k):
    assert len(docs[incident].offenders) == m_k
    assert len(docs[incident].offenses) == m_k


def test_offender_entries_are_padded_and_sorted(docs):
    ages = [(o.offender_id, o.age_num) for o in docs[1].offenders]
    assert ages == [(11, "25 "), (11, "25 "), (12, "30 "), (12, "30 ")]
    assert docs[6].offenders[0].age_num == "NS "


def test_look_alike_offenses_stay_apart(docs):
    assert [(o.offense, o.weapon.weapon) for o in docs[8].offenses] == [("Assault", "Knife")] * 2


def test_null_age_is_kept_as_null_in_json(spark):
    flat = flatten_documents(documents(_tables(spark))).where("incident_id = 2").first()
    doc = json.loads(flat.incident_json)
    assert doc["incident_date"] == "2023-01-31T00:00:00"
    assert json.loads(doc["offenders"]) == [{"offender_id": 21, "age_num": None}] * 2


def test_distinct_shape(spark):
    rows = {r.incident_id: r for r in distinct_documents(_tables(spark)).collect()}
    assert sorted(rows) == [1, 2, 6, 8]
    assert [(len(r.offenders), len(r.offenses)) for _, r in sorted(rows.items())] == \
        [(2, 2), (1, 2), (1, 1), (1, 2)]
    assert rows[6].offenders[0].age_num is None
    assert rows[1].offenders[0].age_num == 25
    assert rows[1].incident_date == dt.date(2023, 1, 5)


def test_documents_do_not_depend_on_partitioning(spark):
    t = _tables(spark)
    spread = DocumentTables(*(df.repartition(7) for df in
                              (t.incident, t.offender, t.offense, t.offense_type, t.weapon, t.weapon_type)))
    a = sorted(map(str, documents(t).collect()))
    b = sorted(map(str, documents(spread).collect()))
    assert a == b


def test_plan_pushes_period_filter_and_uses_no_python(spark, small):
    plan = documents(DocumentTables.read(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(incident_date), GreaterThanOrEqual(incident_date" in plan
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert F is not None


def test_parsing_builds_each_document_once(spark, tmp_path):
    for name, df in vars(_tables(spark)).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    parsed, built = parse_documents(spark, str(tmp_path)), documents(DocumentTables.read(spark, str(tmp_path)))
    due = [(d.incident_id, "offender", i, *o, None, None) for d in built.collect() for i, o in enumerate(d.offenders, 1)]
    due += [(d.incident_id, "offense", i, None, None, p.offense, p.weapon.weapon) for d in built.collect() for i, p in enumerate(d.offenses, 1)]
    assert sorted(map(tuple, parsed.collect()), key=str) == sorted(due, key=str)
    reads = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for df in (parsed, built)]
    assert reads[0] == reads[1] > 0
