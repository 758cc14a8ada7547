"""Approximate nearest neighbours by a forest of hash prefixes.

Rows are dealt into blocks of about BLOCK_ROWS by a hash of their id. Within a
block each tree is an array of hash strings (sides of random planes), sorted. A
query descends to its longest matching prefix in every tree; then all trees
ascend together, one bit at a time, until the rows under the matched prefixes
make up SHARE of the block's distinct vectors, and enough to fill the answer. These candidates are measured
exactly, and each query's best rows of all blocks are merged.

The share is what recall costs when vectors have no structure to exploit: with
these parameters, recall on independent random directions in 64 dimensions is
above 0.95, and on clustered vectors it is higher.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import map_batches, read_table
from blotter.llm.vectors import block, usable

NEIGHBOURS = 10
TREES = 64
DEPTH = 16
SHARE = 0.65
BLOCK_ROWS = 16384
SEED = 11


class HashForest:
    """The sorted hash strings of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        # Of equal vectors only the first `keep` ids can be among a query's nearest.
        order = np.argsort(ids, kind="stable")
        _, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_group = np.argsort(group.ravel(), kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(group.ravel()[by_group]) > 0])
        nth = np.arange(len(ids)) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))
        kept = order[by_group[nth < keep]]
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.enough = max(SHARE * len(kept), min(keep, len(kept)))
        self.middle = self.vectors.mean(0)
        self.planes = np.random.default_rng(SEED).normal(size=(vectors.shape[1], TREES * DEPTH))
        codes = self.codes(self.vectors)
        self.rows = codes.argsort(0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.rows, 0)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string of DEPTH bits per vector and tree, as a number."""
        sides = ((vectors - self.middle) @ self.planes > 0).reshape(len(vectors), TREES, DEPTH)
        return sides @ (1 << np.arange(DEPTH - 1, -1, -1))

    def candidates(self, query: np.ndarray) -> np.ndarray:
        code = self.codes(query[None])[0]
        found = np.zeros(len(self.ids), dtype=bool)
        for level in range(DEPTH, -1, -1):
            low = code >> (DEPTH - level) << (DEPTH - level)
            for tree in range(TREES):
                start, end = np.searchsorted(self.sorted[:, tree], (low[tree], low[tree] + (1 << (DEPTH - level))))
                found[self.rows[start:end, tree]] = True
            if found.sum() >= self.enough:
                break
        return np.flatnonzero(found)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.candidates(query)
        rows = rows[self.ids[rows] != query_id]
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort((self.ids[rows], distance))[:k]
        return self.ids[rows[best]], distance[best]


def _search(k: int):
    """Rows come sorted by block, its vectors before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, forest = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("size", "block", "asks")], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                rows, (size, number, asks) = batch.slice(start, end - start), map(int, keys[start])
                if at != (size, number):
                    at, held, forest = (size, number), [], None
                ids, vectors = rows["vec_id"].to_numpy(), block(rows["embedding"], size)
                if not asks:
                    held.append((ids, vectors))
                    continue
                if not held:
                    continue
                forest = forest or HashForest(*(np.concatenate(x) for x in zip(*held, strict=True)), keep=k + 1)
                found = [forest.nearest(*query, k) for query in zip(ids, vectors, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(x) for x, _ in found])), pa.array(np.concatenate([x for x, _ in found])),
                     pa.array(np.concatenate([d for _, d in found]))], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    The result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision. A query never finds rows of its own id.
    Vectors that are null, zero or not finite, or have no id, take no part;
    queries find only vectors of their own dimension. Of queries that repeat an
    id, the one with the smallest vector counts; repeated rows among the vectors
    are found once.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull()) \
            .withColumn("size", F.size("embedding"))

    rows, asked = clean(vectors), clean(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    columns = ["size", "block", "asks", "vec_id", "embedding"]
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("asks", F.lit(0)).select(columns)
    asking = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("asks", F.lit(1)).select(columns)
    streams = dealt.union(asking).repartition("size", "block").sortWithinPartitions("size", "block", "asks")
    found = (map_batches(streams, _search(k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """The 10 nearest neighbours of each embedding whose id ``every`` divides."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
