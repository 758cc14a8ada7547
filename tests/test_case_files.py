"""Nesting by levels: parents without children, copies, orphans and unknown codes."""

from pyspark.sql import functions as F

from blotter.operators.nesting import nest_children


def test_children_are_gathered_by_their_parent(spark):
    parents = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    children = spark.createDataFrame(
        [(1, 10, "b"), (1, 11, "b"), (1, 10, "b"), (1, 12, None), (3, 13, "x"), (None, 14, "y")], "id long, child long, name string")
    nested = nest_children(parents, children, "id", "names", F.col("name"), ("child",))
    assert {r.id: r.names for r in nested.collect()} == {1: [None, "b", "b"], 2: [], None: []}
    assert [r.names for r in nest_children(parents, children.limit(0), "id", "names", F.col("name")).collect()] == [[], [], []]
