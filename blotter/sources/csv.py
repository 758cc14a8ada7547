"""CSV extracts: header-first, comma-separated, double-quoted files.

The options follow the bulk-load format of relational databases: quotes are
escaped by doubling, quoted fields may hold line breaks, an empty unquoted
field is NULL while a quoted empty field ("") is the empty string, and blanks
around values are kept. Spark's defaults differ on all of these, so every
read and write here sets them explicitly.

Fields are bound to columns by header name, never by position: each file's
header is read first and the file is read with an all-text schema built from
that header, then columns are selected by name and typed.
"""

from __future__ import annotations

import csv as _csv
import io
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never occurs in data: with it, only an empty unquoted
# field reads as NULL and "" reads as the empty string.
_NO_NULL_TEXT = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NO_NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write rows as CSV with a header; null as an empty field, no index."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The raw header names of one CSV file, in order, exactly as written."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"{path} is empty: no header")
    return next(_csv.reader(io.StringIO(first[0][0])))


def read_headers(spark: SparkSession, paths) -> dict[str, list[str]]:
    """The raw header names of many CSV files, found in one job: the first line
    of each file's first part."""
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect()
    return {r["file"]: next(_csv.reader(io.StringIO(r["header"]))) for r in first}


def text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def spans_lines(spark: SparkSession, paths) -> bool:
    """Whether some record of the CSV files has to be read together with the next
    line: a quoted field is still open at the end of its line, or a line holds a
    carriage return or nothing but blanks, which only a whole-file reader keeps.

    Found by many tasks over parts of the files. If there is none, every line is a
    record, and the files can be read in parts as well."""
    line = F.col("value")
    unclosed = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*"', "$1").rlike('(^|,)"')
    kept_whole = (line.contains('"') & unclosed) | line.rlike(r"\r[\s\S]|^[\x00-\x20]+\z")
    return spark.read.option("lineSep", "\n").text(paths).where(kept_whole).limit(1).count() > 0


def read_options(spark: SparkSession, paths) -> dict[str, str]:
    """``CSV_READ_OPTIONS`` that let many tasks share a file unless its records span lines."""
    return CSV_READ_OPTIONS | {"multiLine": str(spans_lines(spark, paths)).lower()}


def csv_scan(spark: SparkSession, paths, names=None) -> DataFrame:
    """Read CSV files as text columns. Without ``names`` the files' own header
    names the columns; files with another header than the first are an error."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if names is None:
        names = read_header(spark, paths[0])
        for path, other in (read_headers(spark, paths) if len(paths) > 1 else {}).items():
            if other != names:
                raise ValueError(f"{path} has another header than {paths[0]}")
    if len({n.lower() for n in names}) < len(names):
        raise ValueError(f"{paths[0]}: header names a column twice")
    return spark.read.options(**read_options(spark, paths)).schema(text_schema(names)).csv(paths)


def csv_records(spark: SparkSession, paths, names, line_breaks: bool = True) -> DataFrame:
    """Read CSV files that share the header ``names``, broken records included.

    One row per record: ``_file``, ``_line`` (the record as written), ``_broken``
    (it has more or fewer fields than the header) and the fields as text columns.
    Many tasks share a file. Only if its records span lines, which ``line_breaks``
    allows, one task finds them and other tasks take them over from there.
    """
    paths = list(paths)
    options = CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line"}
    file = F.col("_metadata.file_path").alias("_file")
    if line_breaks and spans_lines(spark, paths):
        # Read as a single column, every record of several fields is a mismatch, and those are kept as written.
        records = spark.read.options(**options).schema("_only string, _line string").csv(paths).select(
            file, F.coalesce("_line", F.to_csv(F.struct("_only"), CSV_WRITE_OPTIONS)).alias("_line"),
            F.col("_line").isNull().alias("_alone")).hint("rebalance")
    else:
        # Without quotes, and with a separator that no text holds, a line is one field.
        whole = CSV_READ_OPTIONS | {"multiLine": "false", "quote": "", "sep": _NO_NULL_TEXT}
        records = spark.read.options(**whole).schema("_line string").csv(paths).select(file, "_line", F.lit(False).alias("_alone"))
    fields = "".join(f"f{i} string, " for i in range(len(names)))
    parsed = F.from_csv("_line", f"{fields}_mismatch string", options | {"columnNameOfCorruptRecord": "_mismatch"})
    # Filters on generated columns stay above them, so each record is parsed once, not once for every test of a field.
    return records.select("*", F.inline(F.array(parsed))).select(
        "_file", "_line", (F.col("_mismatch").isNotNull() | (F.col("_alone") & F.lit(len(names) > 1))).alias("_broken"),
        *[F.col(f"f{i}").alias(name) for i, name in enumerate(names)])


def checked_header(names, columns, path: str) -> list[str]:
    """Header names matched to table columns without regard to case; an
    unknown or repeated name is an error."""
    lookup = {c.lower(): c for c in columns}
    seen, bound = set(), []
    for n in names:
        key = n.lower()
        if key not in lookup:
            raise ValueError(f"{path}: header names unknown column {n!r}")
        if key in seen:
            raise ValueError(f"{path}: header names column {n!r} twice")
        seen.add(key)
        bound.append(lookup[key])
    return bound


def csv_scan_by_name(spark: SparkSession, paths, schema: T.StructType, cast=None) -> DataFrame:
    """Read CSV files whose headers name the columns in any order or case,
    binding fields by name, and return the table's columns in order, typed
    by ``cast(column, type)`` (a plain cast by default). Files that share a
    header are read together."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p, header in read_headers(spark, paths).items():
        names = tuple(checked_header(header, schema.fieldNames(), p))
        by_header.setdefault(names, []).append(p)
    cast = cast or (lambda c, t: c.cast(t))
    parts = []
    for names, files in by_header.items():
        raw = spark.read.options(**read_options(spark, files)).schema(text_schema(names)).csv(files)
        parts.append(raw.select(*[
            (cast(F.col(f.name), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]))
    return reduce(lambda a, b: a.unionByName(b), parts)


def csv_scan_inferred(spark: SparkSession, path, pinned: dict[str, str]) -> DataFrame:
    """Infer column types from all values, then pin the listed columns to
    the given types and read again with the patched schema."""
    options = read_options(spark, path)
    inferred = (spark.read.options(**options).option("inferSchema", "true")
                .option("samplingRatio", "1.0").csv(path).schema)
    fields = [T.StructField(f.name, T._parse_datatype_string(pinned[f.name]) if f.name in pinned else f.dataType,
                            True) for f in inferred.fields]
    return spark.read.options(**options).schema(T.StructType(fields)).csv(path)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files directly under ``folder`` (file contents are not read)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
               .load(folder).select("path"))
    return [r.path for r in listing.collect()]


def manifest_files(spark: SparkSession, root: str, state: str, year: int, tables) -> dict[str, str]:
    """Find each table's CSV file under ``{root}/{state}-{year}/`` by its
    lower-cased file stem. A listed table without a file, or with two, is an error."""
    folder = os.path.join(root, f"{state}-{year}")
    found = {}
    for path in list_files(spark, folder):
        stem, ext = os.path.splitext(os.path.basename(path))
        if ext.lower() == ".csv":
            if stem.lower() in found:
                raise ValueError(f"two files for table {stem.lower()}: {found[stem.lower()]} and {path}")
            found[stem.lower()] = path
    missing = [t for t in tables if t not in found]
    if missing:
        raise FileNotFoundError(f"no file for table(s) {', '.join(missing)} under {folder}")
    return {t: found[t] for t in tables}


def manifest_scan(spark: SparkSession, root: str, state: str, year: int, tables) -> dict[str, tuple[str, DataFrame]]:
    """Each table's file (see ``manifest_files``) read as text columns:
    {table: (file name, DataFrame)}."""
    files = manifest_files(spark, root, state, year, tables)
    return {t: (os.path.basename(path), csv_scan(spark, path)) for t, path in files.items()}


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text for export: numbers in plain decimal,
    timestamps as yyyy-MM-dd HH:mm:ss with a fraction only when it is not
    zero, dates as yyyy-MM-dd; nulls stay null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
