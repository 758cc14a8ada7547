"""CSV fidelity, binding by header, all-or-nothing loads and restartable
batches, on small files and tables written by the tests."""

import os

import pytest
from pyspark.sql import functions as F
from blotter.functions.text import parse_integer
from blotter.operators.integrity import union_all
from blotter.sources import csv as C


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return str(path)


def test_csv_keeps_nulls_blanks_quotes_and_line_breaks(spark, tmp_path):
    # Made-up rows: an empty field, an empty quoted field, doubled quotes,
    # a quoted line break, the text NA and padded text.
    path = _write(tmp_path / "t.csv",
                  'id,s\n1,\n2,""\n3,"x ""q"" y"\n4,"line\nbreak"\n5,NA\n6,  pad  \n7,Ñé\n')
    got = {r.id: r.s for r in C.csv_scan(spark, path).collect()}
    assert got == {"1": None, "2": "", "3": 'x "q" y', "4": "line\nbreak", "5": "NA",
                   "6": "  pad  ", "7": "Ñé"}


def test_csv_round_trip_loses_nothing(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, ""), (3, 'a "b"\nc'), (4, " x "), (5, "NA")],
                               "id string, s string")
    C.csv_sink(df, str(tmp_path / "out"))
    files = [p for p in C.list_files(spark, str(tmp_path / "out")) if p.endswith(".csv")]
    back = C.csv_scan(spark, files)
    assert back.count() == 5 and df.exceptAll(back).count() == 0


def test_bind_by_header_in_any_order_and_case(spark, tmp_path):
    schema = spark.createDataFrame([], "a bigint, b string").schema
    f1 = _write(tmp_path / "1.csv", "b,a\nx,1\n")
    f2 = _write(tmp_path / "2.csv", "A,B\n2,y\n")
    got = sorted(tuple(r) for r in C.csv_scan_by_name(spark, [f1, f2], schema).collect())
    assert got == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("header", ["a,c", "a,A"])
def test_unknown_or_repeated_header_is_an_error(spark, tmp_path, header):
    schema = spark.createDataFrame([], "a bigint, b string").schema
    f = _write(tmp_path / "bad.csv", f"{header}\n1,2\n")
    with pytest.raises(ValueError):
        C.csv_scan_by_name(spark, [f], schema)


def test_first_data_row_is_loaded(spark, tmp_path):
    f = _write(tmp_path / "one.csv", "a,b\n1,x\n")
    assert C.csv_scan(spark, f).count() == 1


def test_manifest_scan_finds_files_in_any_case(spark, tmp_path):
    folder = tmp_path / "QA-2023"
    folder.mkdir()
    _write(folder / "OFFENSE_TYPE.csv", "offense_code\nK11\n")
    _write(folder / "agencies.csv", "agency_id\n1\n2\n")
    found = C.manifest_scan(spark, str(tmp_path), "QA", 2023, ["offense_type", "agencies"])
    assert {t: (n, df.count()) for t, (n, df) in found.items()} == \
        {"offense_type": ("OFFENSE_TYPE.csv", 1), "agencies": ("agencies.csv", 2)}
    with pytest.raises(FileNotFoundError):
        C.manifest_scan(spark, str(tmp_path), "QA", 2023, ["weapon_type"])


def test_inferred_types_with_pinned_columns(spark, tmp_path):
    # Made-up victim-like rows: integers, a 64-bit id, decimals, codes, NA text.
    path = _write(tmp_path / "v.csv",
                  "a,b,c,d,e,pinned_int,pinned_text\n"
                  "1,12345678901,1.5,NS,,7,3\n"
                  "2,2,2,05,,,4\n"
                  "3,3,NA,XX,,8,5\n")
    df = C.csv_scan_inferred(spark, path, {"pinned_int": "bigint", "pinned_text": "string"})
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("a", "int"), ("b", "bigint"), ("c", "string"), ("d", "string"), ("e", "string"),
        ("pinned_int", "bigint"), ("pinned_text", "string")]
    assert sorted(r.c for r in df.collect()) == ["1.5", "2", "NA"]


def test_two_files_for_one_table_are_an_error(spark, tmp_path):
    folder = tmp_path / "QA-2023"
    folder.mkdir()
    for name in ("Incident.csv", "INCIDENT.csv"):
        (folder / name).write_text("id\n1\n")
    with pytest.raises(ValueError, match="two files for table incident"):
        C.manifest_scan(spark, str(tmp_path), "QA", 2023, ["incident"])


def test_a_trailing_line_break_is_not_part_of_an_integer(spark):
    row = spark.range(1).select(parse_integer(F.lit("12\n")).alias("broken"), parse_integer(F.lit(" -12 ")).alias("right"))
    assert tuple(row.first()) == (None, -12)
