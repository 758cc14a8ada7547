"""Load tables that only the user's own SQL schema file describes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.loading import load_passing_rows
from blotter.sources.schema_file import read_schema


def load_declared_tables(spark: SparkSession, schema_file: str, tables: dict[str, DataFrame], stored: dict[str, DataFrame],
                         target: str) -> DataFrame:
    """Load ``tables`` by the rules that ``schema_file`` declares.

    Rows that pass go to ``{target}/loaded`` with their declared types, others to
    ``{target}/quarantine`` with their outcome; one row per table and outcome is
    returned. References may name rows of the ``stored`` tables, which the file
    doesn't declare. A table that is declared but not given, given but not
    declared, or referred to but neither given nor stored is an error, as is a
    column that the file doesn't declare.
    """
    catalog = read_schema(spark, schema_file)
    known = set(catalog.names) | set(stored)
    if set(catalog.names) != set(tables) or (unknown := {fk.parent for fk in catalog.foreign_keys} - known):
        odd = set(catalog.names) ^ set(tables) or unknown
        raise ValueError(f"tables that are declared, given or referred to, but not all of that: {', '.join(sorted(odd))}")
    for name, rows in tables.items():
        if extra := {c.lower() for c in rows.columns} - set(catalog[name].column_names):
            raise ValueError(f"{schema_file} declares no {', '.join(sorted(extra))} in {name}")
    return load_passing_rows(spark, tables, catalog, target, stored)
