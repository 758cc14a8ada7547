"""Per-row load rules. A row is judged alone, so these rules run in one
narrow pass (no shuffle) over each table, in batch or in a stream.

Rules, checked in order, first failure wins:
  not_null  a declared not-null column is null;
  too_long  a text exceeds its declared length once trailing blanks are ignored;
  bad_type  a value does not convert to its declared type (after recoding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.catalog import Table
from blotter.operators.cleaning import has_null, recode_sentinels, repair_headers, too_long, typed

ROW_RULES = ("not_null", "too_long", "bad_type")
GOOD = "good"


def prepare(df: DataFrame, table: Table) -> DataFrame:
    """Raw rows -> declared names with recoded values (still untyped). Codes
    are recoded only in text columns; an already typed column has none."""
    out = repair_headers(df, table.header_rules)
    text = {f.name for f in out.schema.fields if f.dataType.simpleString() == "string"}
    for column, codes, to in table.recodes:
        if column in text:
            out = recode_sentinels(out, column, codes, to)
    return out


def bad_type(df: DataFrame, table: Table) -> Column:
    """True when a column stored with another type than declared holds a
    non-null value that does not convert."""
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    checks = [F.col(c.name).isNotNull() & typed(F.col(c.name), c.type).isNull()
              for c in table.columns if c.name in stored and stored[c.name] != c.type]
    return F.greatest(*checks, F.lit(False)) if checks else F.lit(False)


def outcome(df: DataFrame, table: Table) -> Column:
    """'good' or the first row rule the row breaks."""
    return (F.when(has_null(df, table.not_null), F.lit("not_null"))
            .when(too_long(df, table), F.lit("too_long"))
            .when(bad_type(df, table), F.lit("bad_type"))
            .otherwise(F.lit(GOOD)))


def label_rows(df: DataFrame, table: Table, name: str = "outcome") -> DataFrame:
    """Prepared rows with an outcome column."""
    prepared = prepare(df, table)
    return prepared.withColumn(name, outcome(prepared, table))
