"""Add one extract after another to the same committed tables.

Every extract repeats code tables, and a load that is run again repeats
everything, so an incoming row equal in every column to a stored one is skipped
and any other is added. Keys stay unique: an extract in which two differing rows
share a key, stored rows included, is refused whole. Foreign keys can be enforced
as well; only new rows are checked then, as stored rows were when they came in.

New rows are written beside the stored ones, which are never rewritten, and
become visible in all tables at once.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import ForeignKey
from blotter.operators.integrity import union_all
from blotter.session import run_together, stage
from blotter.sources.batches import commit, last_commit, new_batch


class RefusedExtract(ValueError):
    """The extract breaks a key; nothing of it was added."""


def judge_rows(incoming: DataFrame, stored: DataFrame | None, key: tuple[str, ...]) -> DataFrame:
    """One row per incoming key value: ``row``, ``is_stored`` and ``clash`` (a null
    part, or rows that differ). Only keys are shuffled to find those of several
    rows, stored ones included; just these rows are then compared in full, by one
    aggregation that is combined in every task before the shuffle."""
    def flagged(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(*key, F.struct(*incoming.columns).alias("_row"), F.lit(is_stored).alias("_stored"))

    keys = incoming.select(*key, F.lit(1).alias("_new"))
    if stored is not None:
        keys = keys.unionByName(stored.select(*key, F.lit(0).alias("_new")))
    null_part = F.greatest(*[F.col(c).isNull() for c in key], F.lit(False))
    several = stage(keys.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
                    .where((F.col("_new") == 1) & ((F.col("_n") > 1) | null_part))
                    .select(*[F.col(c).alias(f"_key_{c}") for c in key]), "shared-keys")
    match = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key])
    rows = flagged(incoming.join(several, match, "left_semi"), False)
    if stored is not None:
        rows = rows.unionByName(flagged(stored.join(several, match, "left_semi"), True))
    compared = (rows.groupBy(*key).agg(F.min("_row").alias("row"), F.max("_row").alias("last"), F.bool_or("_stored").alias("is_stored"))
                .select("row", "is_stored", (null_part | ~F.col("row").eqNullSafe(F.col("last"))).alias("clash")))
    alone = incoming.join(several, match, "left_anti")
    return compared.unionByName(alone.select(
        F.struct(*incoming.columns).alias("row"), F.lit(False).alias("is_stored"), F.lit(False).alias("clash")))


def orphan_counts(new: dict[str, DataFrame], stored: dict[str, DataFrame], keys: list[ForeignKey]) -> DataFrame:
    """(key, n_values): values of new child rows that neither a new nor a stored parent row holds."""
    parts = []
    for fk in keys:
        values = new[fk.child].select(F.col(fk.child_column).alias("_k")).where("_k IS NOT NULL").distinct()
        for parents in (new.get(fk.parent), stored.get(fk.parent)):
            if parents is not None:
                values = values.join(parents.select(F.col(fk.parent_column).alias("_k")), "_k", "left_anti")
        parts.append(values.agg(F.count("_k").alias("n_values")).select(
            F.lit(f"{fk.child}.{fk.child_column}").alias("key"), "n_values"))
    return union_all(parts)


def add_extract(spark: SparkSession, store: str, incoming: dict[str, DataFrame], keys: dict[str, tuple[str, ...]],
                foreign_keys: tuple[ForeignKey, ...] = ()) -> DataFrame:
    """Add the ``incoming`` tables to the committed tables of ``store``.

    ``keys`` has each table's key columns. Raises RefusedExtract, and adds
    nothing, if a key value stands for differing rows or has a null part, or if a
    new row's reference by one of ``foreign_keys`` names no new or stored parent
    row. Tables that ``incoming`` lacks stay as they are. Returns (table_name,
    n_incoming, n_skipped, n_added, n_stored): distinct incoming rows, those
    stored already, those added, and the table's rows afterwards.
    """
    after, _, folders = last_commit(spark, store)
    stored = {name: spark.read.parquet(*paths) for name, paths in folders.items()}
    batch, added, counts = new_batch(store), {}, {}

    def write(name: str) -> None:
        seen = Observation()
        judged = judge_rows(incoming[name], stored.get(name), keys[name]).observe(
            seen, F.count(F.lit(1)).alias("n_incoming"), F.count_if("is_stored").alias("n_skipped"),
            F.count_if("clash").alias("n_clash"))
        path = os.path.join(batch, name)
        judged.where("NOT is_stored AND NOT clash").select("row.*").write.parquet(path)
        counts[name], added[name] = seen.get, path

    run_together(write, incoming)
    if clashes := {n: c["n_clash"] for n, c in counts.items() if c["n_clash"]}:
        raise RefusedExtract(f"key values with a null part or with differing rows: {clashes}")
    enforced = [fk for fk in foreign_keys if fk.child in incoming]
    if enforced:
        new = {name: spark.read.parquet(path) for name, path in added.items()}
        if orphans := {r["key"]: r["n_values"] for r in orphan_counts(new, stored, enforced).where("n_values > 0").collect()}:
            raise RefusedExtract(f"references to rows that neither the extract nor the store has: {orphans}")
    for name, path in added.items():
        if name not in folders or counts[name]["n_incoming"] > counts[name]["n_skipped"]:
            folders[name] = [*folders.get(name, []), path]
    commit(spark, store, batch, folders, after)
    report = spark.createDataFrame(
        [(n, c["n_incoming"], c["n_skipped"], c["n_incoming"] - c["n_skipped"]) for n, c in counts.items()],
        "table_name string, n_incoming bigint, n_skipped bigint, n_added bigint")
    sizes = union_all([spark.read.parquet(*folders[name]).agg(F.count(F.lit(1)).alias("n_stored"))
                       .select(F.lit(name).alias("table_name"), "n_stored") for name in incoming])
    return report.join(sizes, "table_name").select("table_name", "n_incoming", "n_skipped", "n_added", "n_stored")
