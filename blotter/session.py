"""Session-level helpers: the shared work folder and fresh output folders.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. A local session with no
such setting gets a private temporary folder, which is only acceptable because
every task then runs on this machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Session setting that remembers the private folder of a local session.
LOCAL_WORK_KEY = "blotter.local.workDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, making sure checkpoints go there too."""
    path = (spark.conf.get(CHECKPOINT_KEY, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
            or spark.conf.get(LOCAL_WORK_KEY, None))
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for "
                "checkpoints and staged tables"
            )
        path = tempfile.mkdtemp(prefix="blotter-work-")
        spark.conf.set(LOCAL_WORK_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder (not yet created)."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def run_together(job: Callable, items: Iterable, at_once: int = 8) -> list:
    """``job(item)`` for every item, several at a time, results in order. Small
    tables leave most of a cluster idle when their jobs run one after another."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(job, items))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its plan.

    Used between the passes of iterative jobs so that plans do not grow with
    every pass and a lost executor only recomputes one pass.
    """
    work_dir(df.sparkSession)
    # Writing a reliable checkpoint runs the plan again unless the rows are
    # kept from the first run, so keep them (memory, spilling to disk) until
    # the checkpoint files exist.
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = staged.checkpoint(eager=True)
    staged.unpersist()
    return out


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder and read it from there.

    Like ``cut_lineage``, but Spark then knows how large the rows are: it sends a
    small set to every task instead of shuffling the large table it is joined with.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
