"""Large CSV files are read in parts by many tasks, unless their records span lines."""

import pytest

from blotter.sources.csv import csv_records, csv_scan, csv_scan_by_name, csv_scan_inferred, text_schema

NAMES = ["id", "note"]
READERS = {
    "scan": lambda spark, path: csv_scan(spark, path),
    "by_name": lambda spark, path: csv_scan_by_name(spark, path, text_schema(NAMES)),
    "inferred": lambda spark, path: csv_scan_inferred(spark, path, {"id": "string"}),
    "records": lambda spark, path: csv_records(spark, [path], NAMES).where("NOT _broken").select(*NAMES),
}


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("reader", READERS)
def test_a_file_of_single_line_records_is_read_in_parts(spark, tmp_path, small_parts, reader):
    path = tmp_path / "notes.csv"
    path.write_text("id,note\n" + "".join(f'{i},"a ""b"", {i}"\n' for i in range(2000)), encoding="utf-8")
    rows = READERS[reader](spark, str(path))
    assert rows.rdd.getNumPartitions() > 5
    assert sorted((int(r.id), r.note) for r in rows.collect()) == [(i, f'a "b", {i}') for i in range(2000)]


# Made-up fields for the test: line breaks and carriage returns within quotes.
@pytest.mark.parametrize("note", ["x\ny", "x,\r\ny", "\n", 'say "a\nb"', "x\ry"])
@pytest.mark.parametrize("reader", READERS)
def test_records_that_span_lines_stay_whole(spark, tmp_path, small_parts, reader, note):
    path, quoted = tmp_path / "notes.csv", note.replace('"', '""')
    path.write_text("id,note\n" + "".join(f'{i},"{quoted}"\n' for i in range(1000)), encoding="utf-8", newline="")
    rows = READERS[reader](spark, str(path)).collect()
    assert sorted(int(r.id) for r in rows) == list(range(1000))
    assert {r.note.replace("\r\n", "\n") for r in rows} == {note.replace("\r\n", "\n")}
