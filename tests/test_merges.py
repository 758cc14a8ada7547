"""Merges by key: latest submission wins, ties go to the greatest row, reruns
change nothing; document stores keep one current document per key."""

import datetime as dt

from blotter.operators.merge import merge_latest
from blotter.plans.incidents import resubmitted_incidents

SCHEMA = "incident_id bigint, submission_date timestamp_ntz, cleared_except_id bigint"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_submission_wins_and_rerun_is_stable(spark):
    d = lambda day: dt.datetime(2023, 1, day)
    stored = _rows(spark, [(1, d(1), 9), (2, d(1), 9)])
    incoming = _rows(spark, [(1, d(5), 1), (1, d(5), 1), (3, d(2), 9), (2, None, 4)])
    first = merge_latest(stored, incoming, "incident_id", "submission_date")
    got = sorted(tuple(r) for r in first.collect())
    assert got == [(1, d(5), 1), (2, d(1), 9), (3, d(2), 9)]
    again = merge_latest(first, incoming, "incident_id", "submission_date")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_ties_on_the_latest_date_go_to_the_greatest_row(spark):
    d = dt.datetime(2023, 1, 5)
    rows = [(1, d, 9), (1, d, 1), (1, None, 99), (2, d, None), (2, d, 3), (3, None, None), (3, None, None)]
    want = [(1, d, 9), (2, d, 3), (3, None, None)]
    for stored, incoming in ((rows[:3], rows[3:]), (rows[::-1], []), (rows, rows)):
        got = merge_latest(_rows(spark, stored), _rows(spark, incoming), "incident_id", "submission_date")
        assert sorted(map(tuple, got.collect())) == want


def test_resubmissions_are_found_by_bounds_not_by_sets_of_values(spark, tmp_path):
    rows = [(1, "2023-01-01", 1), (1, "2023-02-01", 2), (2, "2023-01-01", 1), (2, "2023-01-01", 2), (2, None, 3),
            (3, "2023-01-01", 4), (3, "2023-03-01", None), (3, "2023-03-01", None), (4, None, 1), (4, None, 2)]
    spark.createDataFrame(rows, "incident_id long, submission_date string, cleared_except_id int").selectExpr(
        "incident_id", "CAST(submission_date AS timestamp_ntz) AS submission_date", "cleared_except_id").write.parquet(
        str(tmp_path / "incident.parquet"))
    found = resubmitted_incidents(spark, str(tmp_path))
    assert sorted((r.incident_id, r.n_versions, r.clearance_changed) for r in found.collect()) == [(1, 2, True), (3, 2, False)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
