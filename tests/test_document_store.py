"""Stored documents: appends keep every copy, the collection reads back with
the expected nested schema."""

import datetime
import json

import pytest

from blotter.plans import documents


def test_appended_twice_means_two_copies(spark, small):
    rows = documents.write_incident_documents(spark, small).collect()
    built = {r.incident_id for r in documents.incident_document_json(spark, small).collect()}
    assert {r.incident_id for r in rows} == built
    assert all(r.n_copies == 2 for r in rows) and len(rows) == 2 * len(built)
    doc = json.loads(rows[0].doc_json)
    assert list(doc) == ["incident_id", "incident_date", "offenders", "offenses"]
    assert all("age_num" in o for r in rows for o in json.loads(r.doc_json)["offenders"])


def test_inferred_document_schema(spark, small):
    got = {r.path: r.data_type for r in documents.document_schema(spark, small).collect()}
    assert got == {
        "incident_id": "bigint", "incident_date": "string", "offenders": "array",
        "offenders[].offender_id": "bigint", "offenders[].age_num": "string", "offenses": "array",
        "offenses[].offense": "string", "offenses[].weapon": "struct", "offenses[].weapon.weapon": "string",
    }
