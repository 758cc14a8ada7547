"""CSV files of many habits: records that are broken are set aside, never the whole load."""

import datetime

import pytest

from blotter.catalog import Column, Table
from blotter.functions.text import parse_timestamp
from blotter.sources.csv import csv_records

NOTES = Table("notes", (Column("id", "bigint"), Column("at", "timestamp_ntz"), Column("note", "string")), ("id",))


def _files(folder, texts):
    paths = []
    for i, text in enumerate(texts):
        (folder / f"{i}.csv").write_text(text, encoding="utf-8", newline="")
        paths.append(str(folder / f"{i}.csv"))
    return paths


def test_records_of_a_single_column(spark, tmp_path):
    files = _files(tmp_path, ['a\n1\n"x,y"\n2,3\n'])
    assert sorted((r._broken, r.a) for r in csv_records(spark, files, ["a"]).collect()) == [(False, "1"), (False, "x,y"), (True, "2")]


def test_dates_fit_a_declared_format_in_full(spark):
    texts = ["05-JAN-2023", "2023-01-05", "2023", "2023-01", " 2023-01-05", "31-FEB-2023", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(parse_timestamp("t", ("dd-MMM-yyyy", "yyyy-MM-dd"))).collect()]
    assert found == [datetime.datetime(2023, 1, 5)] * 2 + [None] * 5
