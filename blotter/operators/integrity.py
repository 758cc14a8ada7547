"""Integrity checks and deletes that a relational database would enforce
through declared constraints, run as Spark jobs over whole tables.

All checks return DataFrames and union their parts, so one action computes
every rule: no per-key driver loop and no collect. Parent key sets are
reduced to distinct values before they meet a child.
Aggregations combine map-side first, so a hot key value (one agency holding a
tenth of all incidents) is counted in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.catalog import Catalog, ForeignKey
from blotter.session import cut_lineage, stage

VIOLATIONS_SCHEMA = "table_name string, rule string, key string, n_rows bigint"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(name: str, frames: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row (label=name, one count column per entry of ``frames``) from
    the row counts of several DataFrames, without a cross join: each count
    is a one-row aggregate, unioned and folded by the label."""
    cols = list(frames)
    parts = []
    for c, df in frames.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(name).alias(label),
            *[(F.col("_n") if o == c else F.lit(0).cast("bigint")).alias(o) for o in cols]))
    return union_all(parts).groupBy(label).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def _keys(parent: DataFrame, column: str, alias: str = "_k") -> DataFrame:
    """Distinct non-null values of a parent column. Spark broadcasts them only
    if its size statistics or the measured shuffle output show them to be small."""
    return parent.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` equals no parent value."""
    keys = _keys(parent, parent_column)
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_k"), "left_anti"))


def referenced(child: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``child`` with boolean ``flag``: its ``column`` value is in ``keys``
    (a one-column DataFrame of distinct values named ``_k``). Left join on
    distinct keys, so no row is repeated."""
    marked = keys.select("_k", F.lit(True).alias(flag))
    return (child.join(marked, F.col(column) == F.col("_k"), "left").drop("_k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


# Not null, primary keys ----------------------------------------------------

def not_null_counts(df: DataFrame, table: str, columns) -> DataFrame | None:
    """(table_name, rule, key, n_rows) for every listed column that has nulls;
    one aggregation per table."""
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return None
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("bigint").alias("n_rows"))
                      for c in columns])
    return (counts.select(F.explode(pairs).alias("p"))
            .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                    "p.key", "p.n_rows")
            .where(F.col("n_rows") > 0))


def check_not_null(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    parts = [not_null_counts(df, name, catalog[name].not_null) for name, df in tables.items()]
    return union_all([p for p in parts if p is not None])


def key_text(columns) -> Column:
    """Key values joined by '|', a null part written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def key_violations(df: DataFrame, columns) -> DataFrame:
    """(key columns..., n_rows) for key values held by two or more rows or
    with a null part; exact repeats count as duplicates."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
    null_part = F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False))
    return counts.where((F.col("n_rows") > 1) | null_part)


def check_primary_keys(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    parts = []
    for name, df in tables.items():
        pk = list(catalog[name].primary_key)
        parts.append(key_violations(df, pk).select(
            F.lit(name).alias("table_name"), key_text(pk).alias("key_value"), "n_rows"))
    return union_all(parts)


def applicable_keys(tables: dict[str, DataFrame], catalog: Catalog) -> list[ForeignKey]:
    return [fk for fk in catalog.foreign_keys if fk.child in tables and fk.parent in tables]


def check_foreign_keys(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """One row per foreign key (zero counts included): child rows whose
    non-null reference names no parent row. Child rows are counted per value
    first, in every task, so only different values are shuffled to the parents."""
    parts = []
    for fk in applicable_keys(tables, catalog):
        values = (tables[fk.child].where(F.col(fk.child_column).isNotNull())
                  .groupBy(F.col(fk.child_column).alias("_c")).agg(F.count(F.lit(1)).alias("n_rows")))
        keys = _keys(tables[fk.parent], fk.parent_column)
        bad = values.join(keys, F.col("_c") == F.col("_k"), "left_anti")
        parts.append(bad.agg(F.coalesce(F.sum("n_rows"), F.lit(0).cast("long")).alias("n_rows")).select(
            F.lit(fk.child).alias("child_table"), F.lit(fk.child_column).alias("child_column"),
            F.lit(fk.parent).alias("parent_table"), F.lit(fk.parent_column).alias("parent_column"),
            "n_rows"))
    return union_all(parts)


def integrity_report(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """All not-null, primary-key and foreign-key violations in one result:
    (table_name, rule, key, n_rows), only rules with violating rows."""
    parts = [check_not_null(tables, catalog)]
    for name, df in tables.items():
        pk = list(catalog[name].primary_key)
        parts.append(key_violations(df, pk).agg(F.sum("n_rows").alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
            F.lit("|".join(pk)).alias("key"), F.col("n_rows").cast("bigint").alias("n_rows")))
    fks = check_foreign_keys(tables, catalog)
    parts.append(fks.select(F.col("child_table").alias("table_name"),
                            F.lit("foreign_key").alias("rule"),
                            F.col("child_column").alias("key"), "n_rows"))
    return union_all(parts).where(F.col("n_rows") > 0)


def check_append_keys(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """(key, n_incoming, n_stored) for key values present on both sides,
    which would break the primary key if the batch were appended."""
    a = incoming.groupBy(key).agg(F.count(F.lit(1)).alias("n_incoming"))
    b = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n_stored"))
    return a.join(b, key, "inner").where(F.col(key).isNotNull())


# Deletes ------------------------------------------------------------------

def _deleted_rows(df: DataFrame, table: str, catalog: Catalog,
                  keysets: dict[tuple[str, str], DataFrame], predicate: Column | None) -> DataFrame:
    """Rows of ``table`` that a delete removes: the predicate holds (null
    counts as false), or a cascading reference equals a deleted parent value."""
    conds = []
    out = df
    if predicate is not None:
        conds.append(F.coalesce(predicate, F.lit(False)))
    for i, fk in enumerate(catalog.parents_of(table)):
        keys = keysets.get((fk.parent, fk.parent_column))
        if fk.cascade and keys is not None:
            flag = f"_d{i}"
            out = referenced(out, fk.child_column, keys, flag)
            conds.append(F.col(flag))
    if not conds:
        return out.where(F.lit(False))
    hit = conds[0]
    for c in conds[1:]:
        hit = hit | c
    return out.where(hit)


def _referenced_columns(catalog: Catalog, table: str, tables) -> list[str]:
    return sorted({fk.parent_column for fk in catalog.children_of(table)
                   if fk.cascade and fk.child in tables})


def cascade_delete(tables: dict[str, DataFrame], catalog: Catalog, table: str,
                   predicate: Column) -> dict[str, DataFrame]:
    """Delete rows of ``table`` matching ``predicate`` and, level by level,
    every row whose cascading reference equals a deleted value. A value
    counts as deleted when any row holding it was deleted; null references
    never match, and rows that were orphans before stay.

    Only key columns travel between levels: for each level the distinct
    deleted values that children refer to are computed from a narrow
    projection and staged, so the plan does not grow with every level and
    whole rows are not shuffled to meet a small set of values.
    Returns each table's remaining rows (anti joins against the deleted
    values of its cascading parents), ready to be written in one pass.
    """
    order = [t for t in catalog.level_order() if t in tables]
    keysets: dict[tuple[str, str], DataFrame] = {}
    for name in order:
        wanted = _referenced_columns(catalog, name, tables)
        if not wanted:
            continue
        if name == table:
            source = tables[name]
        else:
            refs = [fk.child_column for fk in catalog.parents_of(name) if fk.cascade]
            source = tables[name].select(*sorted(set(refs) | set(wanted)))
        gone = _deleted_rows(source, name, catalog, keysets, predicate if name == table else None)
        for column in wanted:
            keysets[(name, column)] = stage(
                gone.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct(), "deleted-keys")
    remaining = {}
    for name in order:
        out = tables[name]
        if name == table:
            out = out.where(~F.coalesce(predicate, F.lit(False)))
        for fk in catalog.parents_of(name):
            keys = keysets.get((fk.parent, fk.parent_column))
            if fk.cascade and keys is not None:
                out = out.join(keys, F.col(fk.child_column) == F.col("_k"), "left_anti")
        remaining[name] = out
    return remaining


def delete_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_before, n_deleted, n_after) from row counts."""
    counts = union_all([row_counts(n, {"n_before": before[n], "n_after": after[n]}) for n in before])
    return counts.select("table_name", "n_before", (F.col("n_before") - F.col("n_after")).alias("n_deleted"),
                         "n_after")


def delete_blockers(tables: dict[str, DataFrame], catalog: Catalog, table: str,
                    predicate: Column) -> DataFrame:
    """Rows that block deleting ``table`` rows matching ``predicate`` through
    keys that do not cascade: (parent_table, parent_key, child_table, n_rows)
    per requested parent key value with referencing child rows."""
    parts = []
    requested = tables[table].where(predicate)
    for fk in catalog.children_of(table):
        if fk.cascade or fk.child not in tables:
            continue
        keys = requested.select(F.col(fk.parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        refs = tables[fk.child].join(keys, F.col(fk.child_column) == F.col("_k"), "left_semi")
        parts.append(refs.groupBy(fk.child_column).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("parent_table"),
            F.col(fk.child_column).cast("string").alias("parent_key"),
            F.lit(fk.child).alias("child_table"), "n_rows"))
    return union_all(parts)


# Stands for the pass that loses a value if a kept row holds it.
STAYS = 2**31 - 1


def orphan_closure(tables: dict[str, DataFrame], catalog: Catalog, staged: bool = False):
    """Remove orphans along every foreign key, pass after pass, until a pass
    removes nothing. Each pass judges every table against the rows kept at
    the start of the pass; a row is an orphan when a non-null reference
    equals no value held by a kept parent row.

    One sweep from parents to children gives the same result. A value that no
    parent row holds is lost from the start (pass 0), a value whose holders all
    go is lost with the last of them, and a row goes one pass after the first of
    its references is lost. Only key values are shuffled to find the lost ones;
    these are usually few, so whole rows meet them where they are. ``staged``
    writes the judged rows once, for tables that are costly to compute or whose
    kept and removed rows are both needed.

    Returns (kept tables, removed rows per table, counts DataFrame of
    (table_name, n_before, n_after), number of passes that removed rows).
    """
    fks = applicable_keys(tables, catalog)
    judged: dict[str, DataFrame] = {}
    lost: dict[tuple[str, str], DataFrame] = {}  # _k, _lost: lost values and the pass that loses them
    for name in [t for t in catalog.level_order() if t in tables]:
        rows, passes = tables[name], [F.lit(None).cast("int"), F.lit(None).cast("int")]
        for i, fk in enumerate(fk for fk in fks if fk.child == name):
            if fk.parent == name:
                raise ValueError(f"{name} refers to itself, which a single sweep can't resolve")
            values = lost[(fk.parent, fk.parent_column)].withColumnRenamed("_lost", f"_lost{i}")
            rows = rows.join(values, F.col(fk.child_column) == F.col("_k"), "left").drop("_k")
            passes.append(F.col(f"_lost{i}"))
        judged[name] = rows.select(*tables[name].columns, (F.least(*passes) + 1).alias("_pass"))
        if staged:
            judged[name] = stage(judged[name], "judged-rows")
        for column in sorted({fk.parent_column for fk in fks if fk.parent == name}):
            held = judged[name].select(F.col(column).alias("_k"), F.coalesce("_pass", F.lit(STAYS)).alias("_lost"))
            named = [tables[fk.child].select(F.col(fk.child_column).alias("_k"), F.lit(0).alias("_lost"))
                     for fk in fks if (fk.parent, fk.parent_column) == (name, column)]
            lost[(name, column)] = stage(
                union_all([held, *named]).where("_k IS NOT NULL").groupBy("_k").agg(F.max("_lost").alias("_lost"))
                .where(F.col("_lost") < STAYS), "lost-values")
    totals = cut_lineage(union_all([
        df.agg(F.count(F.lit(1)).alias("n_before"), F.count_if(F.col("_pass").isNull()).alias("n_after"),
               F.max("_pass").alias("passes")).select(F.lit(name).alias("table_name"), "*")
        for name, df in judged.items()]))
    kept = {n: df.where(F.col("_pass").isNull()).drop("_pass") for n, df in judged.items()}
    removed = {n: df.where(F.col("_pass").isNotNull()).drop("_pass") for n, df in judged.items()}
    return kept, removed, totals.drop("passes"), totals.agg(F.max("passes")).first()[0] or 0
