"""Adding extracts one after another: equal rows are skipped, clashes and orphans refuse all of it."""

import pytest

from blotter.catalog import ForeignKey
from blotter.plans.adding import  judge_rows

KEYS = {"parent": ("id",), "child": ("id", "part")}
LINKS = (ForeignKey("child", "parent_id", "parent", "id", False),)


def _extract(spark, parents, children):
    return {"parent": spark.createDataFrame(parents, "id long, name string"),
            "child": spark.createDataFrame(children, "id long, part long, parent_id long")}


def _counts(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_rows_alone_with_their_key_are_not_shuffled(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (4, "e")], "id long, name string")
    stored = spark.createDataFrame([(3, "c"), (9, "z")], "id long, name string")
    judged = judge_rows(rows, stored, ("id",))
    plan = judged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    assert sorted((r.row.id, r.is_stored, r.clash) for r in judged.collect()) == [
        (1, False, False), (2, False, False), (3, True, False), (4, False, True)]
