"""Schema files: what is declared is checked, and what can't be understood is an error."""

import pytest

from blotter.catalog import ForeignKey
from blotter.plans.declared_loading import load_declared_tables
from blotter.sources.schema_file import parse_schema

SCHEMA = """
-- Made-up tables for the test.
CREATE TABLE public.shop (id smallint PRIMARY KEY, "Name" character varying(3) NOT NULL, kind char(4) DEFAULT 'a,(b', flag char, share numeric(10, 2));
CREATE TABLE IF NOT EXISTS visit (
    shop_id int REFERENCES shop (id) ON DELETE CASCADE, day date, until timestamp without time zone,
    note text DEFAULT NULL /* free text */);
ALTER TABLE ONLY visit ADD CONSTRAINT visit_key PRIMARY KEY (shop_id, day);
"""


def test_declarations_become_a_catalog():
    shop, visit = parse_schema(SCHEMA).tables
    assert [(c.name, c.type, c.nullable, c.length, c.fixed) for c in shop.columns] == [
        ("id", "smallint", False, None, False), ("name", "string", False, 3, False), ("kind", "string", True, 4, True), ("flag", "string", True, 1, True),
        ("share", "decimal(10,2)", True, None, False)]
    assert shop.defaults == {"kind": "a,(b"} and visit.primary_key == ("shop_id", "day")
    assert [c.type for c in visit.columns] == ["int", "date", "timestamp_ntz", "string"]
    assert parse_schema(SCHEMA).foreign_keys == (ForeignKey("visit", "shop_id", "shop", "id", True),)


@pytest.mark.parametrize("text", [
    "CREATE TABLE t (id blob PRIMARY KEY)", "CREATE TABLE t (id int PRIMARY KEY, n int CHECK (n > 0))", "CREATE TABLE t (id int)",
    "CREATE TABLE t (id int PRIMARY KEY, id int)", "CREATE TABLE t (id int(4) PRIMARY KEY)", "DROP TABLE t",
    "CREATE TABLE t (id int PRIMARY KEY) WITH (x)", "ALTER TABLE u ADD PRIMARY KEY (id)", "CREATE TABLE t (id int PRIMARY KEY, PRIMARY KEY (b))",
    "CREATE TABLE t (a int, b int, PRIMARY KEY (a), FOREIGN KEY (a, b) REFERENCES u (a, b))",
])
def test_a_declaration_that_is_not_understood_is_an_error(text):
    with pytest.raises(ValueError):
        parse_schema(text)


def test_rows_are_held_to_the_file_alone(spark, tmp_path):
    file, target = tmp_path / "schema.sql", str(tmp_path / "out")
    file.write_text(SCHEMA)
    shops = [(1, "abc  "), (1, "abc  "), (2, "abcd"), (3, None), (40_000, "x"), (5, "x"), (5, "y"), (None, "x")]
    visits = [(1, "2023-01-01"), (5, "2023-01-01"), (7, "2023-01-01"), (9, "2023-01-01"), (1, None)]
    tables = {"shop": spark.createDataFrame(shops, "id long, name string"), "visit": spark.createDataFrame(visits, "shop_id long, day string")}
    found = {(r.table_name, r.outcome): r.n_rows for r in load_declared_tables(spark, str(file), tables, {}, target).collect()}
    assert found == {("shop", "loaded"): 1, ("shop", "repeat"): 1, ("shop", "too_long"): 1, ("shop", "not_null"): 2, ("shop", "bad_type"): 1,
                     ("shop", "duplicate_key"): 2, ("visit", "loaded"): 1, ("visit", "orphan"): 3, ("visit", "not_null"): 1}
    assert [tuple(r) for r in spark.read.parquet(f"{target}/loaded/shop").collect()] == [(1, "abc", "a,(b", None, None)]
    with pytest.raises(ValueError):
        load_declared_tables(spark, str(file), {"shop": tables["shop"]}, {}, target)
