"""Integrity rules on small made-up tables with planted faults, and the
orphan closure against a brute-force fixed point computed in Python."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.catalog import Catalog, ForeignKey, Table, Column
from blotter.operators import integrity as I


def _table(name, cols, pk):
    return Table(name, tuple(Column(c, "bigint", c not in pk) for c in cols), tuple(pk))


CHAIN = Catalog(
    tables=(
        _table("month", ["did"], ["did"]),
        _table("incident", ["incident_id", "did"], ["incident_id"]),
        _table("offense", ["offense_id", "incident_id"], ["offense_id"]),
        _table("weapon", ["weapon_id", "offense_id"], ["weapon_id", "offense_id"]),
        _table("offender", ["offender_id", "incident_id"], ["offender_id"]),
        _table("victim", ["victim_id", "incident_id"], ["victim_id"]),
        _table("rel", ["victim_id", "offender_id"], ["victim_id", "offender_id"]),
    ),
    foreign_keys=(
        ForeignKey("incident", "did", "month", "did", True),
        ForeignKey("offense", "incident_id", "incident", "incident_id", True),
        ForeignKey("weapon", "offense_id", "offense", "offense_id", True),
        ForeignKey("offender", "incident_id", "incident", "incident_id", True),
        ForeignKey("victim", "incident_id", "incident", "incident_id", True),
        ForeignKey("rel", "victim_id", "victim", "victim_id", True),
        ForeignKey("rel", "offender_id", "offender", "offender_id", True),
    ),
)


def _frames(spark, data):
    return {t.name: spark.createDataFrame(data[t.name], ", ".join(f"{c} bigint" for c in t.column_names))
            for t in CHAIN.tables}


SMALL = {
    "month": [(1,), (2,), (None,)],
    "incident": [(10, 1), (11, 2), (12, None), (13, 9)],
    "offense": [(100, 10), (101, 11), (102, 13), (103, 99)],
    "weapon": [(1, 100), (1, 100), (2, 101), (3, 102), (4, 103)],
    "offender": [(500, 10), (501, 11), (502, 13)],
    "victim": [(700, 10), (701, 11)],
    "rel": [(700, 500), (701, 501), (700, 501), (701, 502)],
}


def test_primary_key_violations(spark):
    got = {(r.table_name, r.key_value): r.n_rows
           for r in I.check_primary_keys(_frames(spark, SMALL), CHAIN).collect()}
    assert got == {("month", ""): 1, ("weapon", "1|100"): 2}


def test_foreign_keys_count_orphans_and_accept_nulls(spark):
    got = {(r.child_table, r.child_column): r.n_rows
           for r in I.check_foreign_keys(_frames(spark, SMALL), CHAIN).collect()}
    assert got[("incident", "did")] == 1          # did 9 has no month; null did is fine
    assert got[("offense", "incident_id")] == 1   # incident 99
    assert got[("weapon", "offense_id")] == 0
    assert len(got) == 7


def test_cascade_delete_follows_cascading_keys(spark):
    tables = _frames(spark, SMALL)
    remaining = I.cascade_delete(tables, CHAIN, "month", F.col("did") == 1)
    counts = {r.table_name: (r.n_before, r.n_deleted) for r in I.delete_counts(tables, remaining).collect()}
    assert counts["month"] == (3, 1)
    assert counts["incident"] == (4, 1)       # incident 12 with null did stays
    assert counts["offense"] == (4, 1)
    assert counts["weapon"] == (5, 2)         # both copies of (1, 100)
    assert counts["rel"] == (4, 2)            # either parent deleted: 700 (victim of 10) and 500


def test_delete_blockers(spark):
    catalog = Catalog(CHAIN.tables, (ForeignKey("incident", "did", "month", "did", False),))
    got = I.delete_blockers(_frames(spark, SMALL), catalog, "month", F.col("did").isin(1, 2)).collect()
    assert sorted((r.parent_key, r.child_table, r.n_rows) for r in got) == [("1", "incident", 1), ("2", "incident", 1)]


def _brute_closure(data):
    keep = {t: list(rows) for t, rows in data.items()}
    cols = {t.name: t.column_names for t in CHAIN.tables}
    passes = 0
    while True:
        values = {(fk.parent, fk.parent_column): {r[cols[fk.parent].index(fk.parent_column)] for r in keep[fk.parent]}
                  for fk in CHAIN.foreign_keys}
        nxt = {}
        for t, rows in keep.items():
            fks = [fk for fk in CHAIN.foreign_keys if fk.child == t]
            nxt[t] = [r for r in rows if all(
                r[cols[t].index(fk.child_column)] is None
                or r[cols[t].index(fk.child_column)] in values[(fk.parent, fk.parent_column)] for fk in fks)]
        removed = sum(len(keep[t]) - len(nxt[t]) for t in keep)
        keep = nxt
        if not removed:
            return keep, passes
        passes += 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_orphan_closure_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    pick = lambda lo, hi: None if rnd.random() < 0.1 else rnd.randint(lo, hi)
    data = {
        "month": [(pick(1, 8),) for _ in range(6)],
        "incident": [(rnd.randint(10, 40), pick(1, 10)) for _ in range(30)],
        "offense": [(rnd.randint(100, 160), pick(10, 45)) for _ in range(50)],
        "weapon": [(rnd.randint(1, 3), pick(100, 170)) for _ in range(40)],
        "offender": [(rnd.randint(500, 540), pick(10, 45)) for _ in range(40)],
        "victim": [(rnd.randint(700, 740), pick(10, 45)) for _ in range(40)],
        "rel": [(pick(700, 745), pick(500, 545)) for _ in range(40)],
    }
    kept, removed, _, passes = I.orphan_closure(_frames(spark, data), CHAIN)
    want, want_passes = _brute_closure(data)
    for t in data:
        assert sorted(map(tuple, kept[t].collect()), key=str) == sorted(want[t], key=str), t
        assert kept[t].count() + removed[t].count() == len(data[t]), t
    assert passes == want_passes


def test_whole_rows_meet_only_the_lost_values(spark):
    """Many values stay and one is lost, so rows are judged without a shuffle."""
    catalog = Catalog((_table("month", ["did"], ["did"]), _table("incident", ["incident_id", "did"], ["incident_id"])),
                      CHAIN.foreign_keys[:1])
    months = spark.range(20000).select((F.col("id") * 1000).alias("did"))
    incidents = spark.range(20001).select(F.col("id").alias("incident_id"), (F.col("id") * 1000).alias("did"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50k")
    try:
        kept, removed, _, _ = I.orphan_closure({"month": months, "incident": incidents}, catalog)
        plan = kept["incident"]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.incident_id for r in removed["incident"].collect()] == [20000]
