"""Cleaning operators that turn raw extract rows into declared columns:
header repair, code recoding, typing, default filling and text fitting. Each works on any table described in the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.catalog import VICTIM_AGE_CODES, Table
from blotter.functions.text import fit_char, fit_varchar, fits_length, parse_integer, parse_iso, recode

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_DATE_TYPES = {"date", "timestamp", "timestamp_ntz"}


def repaired_name(raw: str, rules) -> str:
    """Apply ordered, case-sensitive literal replacements to one header name."""
    for old, new in rules:
        raw = raw.replace(old, new)
    return raw


def repair_headers(df: DataFrame, rules) -> DataFrame:
    """Rename columns by the table's header rules; values are untouched."""
    return df.toDF(*[repaired_name(c, rules) for c in df.columns])


def recode_sentinels(df: DataFrame, column: str, codes=VICTIM_AGE_CODES, to: str = "0") -> DataFrame:
    """Whole values equal to one of ``codes`` become ``to`` (before typing)."""
    return df.withColumn(column, recode(column, codes, to))


def typed(c: Column, type_: str) -> Column:
    """Text or a narrower value converted to a declared type. Integer text
    must be digits with an optional sign after trimming blanks; anything
    that does not convert gives null."""
    if type_ in _INTEGER_TYPES:
        return F.when(c.isNull(), F.lit(None).cast(type_)).otherwise(
            parse_integer(c.cast("string"), type_))
    return parse_iso(c, type_) if type_ in _DATE_TYPES else c.try_cast(type_)


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Every catalog column converted to its declared type, in declared order."""
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(*[(F.col(c.name) if stored[c.name] == c.type else typed(F.col(c.name), c.type)).alias(c.name)
                       for c in table.columns])


def fill_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add each catalog column missing from ``df`` with its declared default
    (None is SQL NULL); columns present keep their values, nulls included."""
    out = df
    for c in table.columns:
        if c.name not in df.columns:
            out = out.withColumn(c.name, F.lit(table.defaults.get(c.name)).cast(c.type))
    return out


def fit_strings(df: DataFrame, table: Table) -> DataFrame:
    """Pad CHAR(n) columns and cut blank excess of VARCHAR(n) columns; a value
    too long for its column becomes null (flag it with ``too_long``)."""
    fitted = {c.name: (fit_char(c.name, c.length) if c.fixed else fit_varchar(c.name, c.length))
              for c in table.sized if c.name in df.columns}
    return df.select(*[fitted[c].alias(c) if c in fitted else F.col(c) for c in df.columns])


def too_long(df: DataFrame, table: Table) -> Column:
    """True when some sized text column holds a value over its length once
    trailing blanks are ignored."""
    checks = [~fits_length(c.name, c.length) for c in table.sized if c.name in df.columns]
    return F.greatest(*checks, F.lit(False)) if checks else F.lit(False)


def has_null(df: DataFrame, columns) -> Column:
    checks = [F.col(c).isNull() for c in columns if c in df.columns]
    return F.greatest(*checks, F.lit(False)) if checks else F.lit(False)
