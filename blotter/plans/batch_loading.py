"""Load tables batch by batch as rows arrive, with foreign keys enforced throughout.

A row may arrive before the row it refers to. It then waits, and every later batch
tries it again, until everything it refers to is loaded. Parents are judged before
their children, so rows of one batch may refer to each other. A batch adds its
loaded rows to all tables at once; stored rows are never written again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.catalog import Catalog, ForeignKey, Table
from blotter.sources.batches import commit, last_commit, new_batch

# Folder name of rows that wait for nothing; other rows lie in folders named for the columns they wait for.
NOTHING = "nothing"


def _waits_for(rows: DataFrame, keys: list[ForeignKey], parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_waits_for``: the columns whose value no loaded parent row holds."""
    columns, waits = rows.columns, []
    for i, fk in enumerate(keys):
        value = F.col(fk.child_column).alias("_k")
        missing = rows.select(value).where("_k IS NOT NULL").distinct()
        if fk.parent in parents:
            missing = missing.join(parents[fk.parent].select(F.col(fk.parent_column).alias("_k")), "_k", "left_anti")
        rows = rows.join(missing.withColumn(f"_missing{i}", F.lit(fk.child_column)), F.col(fk.child_column) == F.col("_k"), "left").drop("_k")
        waits.append(F.col(f"_missing{i}"))
    names = F.concat_ws(",", *waits) if waits else F.lit("")
    return rows.select(*columns, F.when(names == "", NOTHING).otherwise(names).alias("_waits_for"))


def load_batch(spark: SparkSession, store: str, batch: str, arrived: dict[str, DataFrame],
               foreign_keys: tuple[ForeignKey, ...]) -> dict[str, dict[str, int]]:
    """Load what can be loaded of the ``arrived`` rows and of those still waiting.

    Exact repeated rows count once, and null references wait for nothing. Returns
    for each arriving table how many rows arrived, were loaded, were loaded after
    waiting, and wait now. A ``batch`` whose name was loaded before changes
    nothing and returns no counts.
    """
    after, _, folders = last_commit(spark, store)
    if f"batch {batch}" in folders:
        return {}
    root, counts = new_batch(store), {}
    parents = {fk.parent for fk in foreign_keys}
    loaded = {name: (spark.read.schema(arrived[name].schema) if name in arrived else spark.read).parquet(*paths)
              for name, paths in folders.items() if name in parents}
    tables = Catalog(tuple(Table(name, (), ()) for name in {*arrived, *loaded, *(fk.parent for fk in foreign_keys)}), foreign_keys)
    for name in [t for t in tables.level_order() if t in arrived]:
        rows, path = arrived[name].distinct(), os.path.join(root, name)
        schema = rows.schema
        candidates = rows.withColumn("_new", F.lit(True))
        if waiting := folders.get(f"waiting {name}"):
            old = spark.read.schema(f"{_ddl(schema)}, _waits_for string").parquet(*waiting).where(F.col("_waits_for") != NOTHING)
            candidates = candidates.unionByName(old.drop("_waits_for").withColumn("_new", F.lit(False)))
        seen, done = Observation(), F.col("_waits_for") == NOTHING
        judged = _waits_for(candidates, [fk for fk in foreign_keys if fk.child == name], loaded).observe(
            seen, F.count_if("_new").alias("n_arrived"), F.count_if(done).alias("n_loaded"),
            F.count_if(done & ~F.col("_new")).alias("n_released"), F.count_if(~done).alias("n_waiting"))
        judged.drop("_new").write.partitionBy("_waits_for").parquet(path)
        counts[name] = seen.get
        folders[f"waiting {name}"] = [path] if counts[name]["n_waiting"] else []
        if counts[name]["n_loaded"]:
            new = os.path.join(path, f"_waits_for={NOTHING}")
            folders[name] = [*folders.get(name, []), new]
            loaded[name] = spark.read.schema(schema).parquet(*folders[name])
    commit(spark, store, root, folders | {f"batch {batch}": [root]}, after)
    return counts


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
