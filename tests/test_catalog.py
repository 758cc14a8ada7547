"""The catalog agrees with the stored extract tables."""

import os

import pytest
from pyspark.sql import types as T

from blotter.catalog import EXTRACT
from blotter.operators.cleaning import repair_headers
from oracle import same_rows


@pytest.mark.parametrize("name", EXTRACT.names)
def test_catalog_columns_match_stored_tables(spark, small, name):
    stored = repair_headers(spark.read.parquet(os.path.join(small, f"{name}.parquet")),
                            EXTRACT[name].header_rules)
    declared = [(c.name, c.type) for c in EXTRACT[name].columns]
    actual = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
    if name == "victim":  # ages are stored as raw text and declared as small integers
        actual = [(n, "smallint" if n == "age_num" else t) for n, t in actual]
    assert declared == actual


def test_foreign_keys_point_at_primary_keys():
    for fk in EXTRACT.foreign_keys:
        assert EXTRACT[fk.parent].primary_key == (fk.parent_column,), fk
        EXTRACT[fk.child].column(fk.child_column)


def test_level_order_puts_parents_first():
    order = EXTRACT.level_order()
    for fk in EXTRACT.foreign_keys:
        assert order.index(fk.parent) < order.index(fk.child)
