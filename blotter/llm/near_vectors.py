"""Near-duplicate vectors by an inverted multi-index.

Unit vectors are cut into halves, and each half has its own codebook. A pair of
codewords is a cell of the product grid, and every vector is stored in the cell
of its nearest codewords. The distance from a vector to a cell is at least the
root of the summed squares of its distances to the two codewords' regions, so
visiting the cells in order of that bound and stopping at the radius that the
similarity threshold allows finds every link (a target recall of 1). Vectors
found there are compared in double precision.

Equal vectors are compared once. A cell's vectors are split into parts of
bounded size, and visitors stream past each part, so one hot cell is shared by
many tasks. Tasks report counts and one link to a group's head for each vector,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.tables import map_batches, read_table, staged
from blotter.llm.vectors import block, usable

COSINE = 0.98
# Codewords for each half: so many that a cell holds about PART_ROWS vectors, and
# never fewer than these. They are fitted on SAMPLE_ROWS vectors, or 16 a codeword.
CODEWORDS = 8
SAMPLE_ROWS = 4096
PART_ROWS = 4096
VISIT_ROWS = 1024
BOUNDS = 4_000_000  # worked out at once


def fit_codebook(halves: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """K-means from evenly spaced rows; fewer rows than words give fewer words."""
    book = np.unique(halves, axis=0)
    book = book[np.linspace(0, len(book) - 1, min(words, len(book))).astype(int)]
    for _ in range(rounds):
        nearest = ((halves ** 2).sum(1)[:, None] - 2 * halves @ book.T + (book ** 2).sum(1)).argmin(1)
        book = np.stack([halves[nearest == j].mean(0) if (nearest == j).any() else book[j]
                         for j in range(len(book))])
    return np.unique(book, axis=0)


def region_distances(halves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lower bounds of the distance to each codeword's region, and the nearest codeword.

    A region lies behind the plane halfway between its codeword and any other.
    """
    rows = max(1, BOUNDS // (len(book) * max(book.shape)))
    if len(halves) > rows:
        parts = [region_distances(halves[i:i + rows], book) for i in range(0, len(halves), rows)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))
    squared = ((halves[:, None] - book[None]) ** 2).sum(2)
    apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(2))
    np.fill_diagonal(apart, np.inf)
    behind = ((squared[:, :, None] - squared[:, None, :]) / (2 * apart)).max(2)
    return np.maximum(behind, 0) ** 2, squared.argmin(1)


def cells_to_visit(units: np.ndarray, books: tuple[np.ndarray, np.ndarray],
                   radius: float) -> tuple[np.ndarray, list[list[int]]]:
    """Each vector's own cell, and the cells up to it in which linked vectors can lie.

    A pair in two cells is found by the vector of the higher cell alone. The
    traversal takes, for each codeword of the first half in order of distance,
    codewords of the second half in order of distance until the radius is passed.
    """
    middle = units.shape[1] // 2
    (near_1, own_1), (near_2, own_2) = (region_distances(h, b) for h, b in
                                        zip((units[:, :middle], units[:, middle:]), books, strict=True))
    width, limit = len(books[1]), radius ** 2 + 1e-9
    own = own_1 * width + own_2
    order_1, order_2 = near_1.argsort(1, kind="stable"), near_2.argsort(1, kind="stable")
    visits = []
    for i in range(len(units)):
        cells = []
        for a in order_1[i]:
            if near_1[i, a] + near_2[i, order_2[i, 0]] > limit:
                break
            for b in order_2[i]:
                if near_1[i, a] + near_2[i, b] > limit:
                    break
                if (cell := int(a * width + b)) <= own[i]:
                    cells.append(cell)
        visits.append(cells)
    return own, visits


def _heads(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A common label for visitors (rows) and members (columns) that links connect."""
    rows, cols = np.arange(links.shape[0]), np.arange(links.shape[1]) + links.shape[0]
    while True:
        new_rows = np.minimum(rows, np.where(links, cols[None], rows[:, None]).min(1, initial=links.size + 1))
        new_cols = np.minimum(cols, np.where(links, new_rows[:, None], cols[None]).min(0, initial=links.size + 1))
        if (new_rows == rows).all() and (new_cols == cols).all():
            return rows, cols
        rows, cols = new_rows, new_cols


def _compare(cosine: float):
    """Stream each part's visitors past its members; rows come sorted by part, members first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, members = None, []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("group_id", "cell", "part", "visits")], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                rows, key = batch.slice(start, end - start), tuple(keys[start][:3])
                size = len(rows["embedding"][0])
                values = (rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), rows["home"].to_numpy(),
                          block(rows["embedding"], size))
                if key != part:
                    part, members = key, []
                if not keys[start][3]:
                    members.append(values)
                    continue
                if not members:
                    continue
                members = [tuple(np.concatenate(x) for x in zip(*members, strict=True))]
                for at in range(0, end - start, VISIT_ROWS):
                    yield from linked(members[0], tuple(x[at:at + VISIT_ROWS] for x in values))

    def linked(members: tuple, visitors: tuple) -> Iterator[pa.RecordBatch]:
        (m_id, m_n, m_home, m), (v_id, v_n, v_home, v) = members, visitors
        found = v @ m.T >= cosine * np.linalg.norm(v, axis=1)[:, None] * np.linalg.norm(m, axis=1)
        found &= (v_home[:, None] != m_home) | (v_id[:, None] > m_id)
        rows, cols = found.any(1), found.any(0)
        if rows.any():
            found, v_id, v_n, m_id, m_n = found[rows][:, cols], v_id[rows], v_n[rows], m_id[cols], m_n[cols]
            ids = np.r_[v_id, m_id]
            heads = np.concatenate(_heads(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.r_[found @ m_n, v_n @ found]), pa.array(ids[heads])],
                ["vec_id", "links", "head"])

    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE, codewords: int | None = None) -> DataFrame:
    """Each vector's links to others of its label, and its group of linked vectors.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. The result has one row per row: ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable by links, the vector's own included)
    and ``kept`` (the vector is its group's smallest). Vectors without a label,
    with null or non-finite components, or of length zero link with nothing, and
    neither do vectors of different dimensions. Repeated rows link as equal
    vectors. Rows without ``vec_id`` link with nothing and have no group.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").alias("label"))
    fit = usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = vectors.where(fit).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    same = staged(same.withColumn("group_id", F.xxhash64("label", F.size("embedding"))), "distinct-vectors")

    words = codewords or max(CODEWORDS, int(np.ceil(np.sqrt(same.count() / PART_ROWS))))
    sample = same.orderBy(F.xxhash64("first_id")).limit(max(SAMPLE_ROWS, 16 * words)).select("embedding").toPandas()["embedding"]
    books = {}
    for size in {len(v) for v in sample}:
        rows = np.stack([v for v in sample if len(v) == size]).astype(np.float64)
        rows /= np.linalg.norm(rows, axis=1)[:, None]
        books[size] = tuple(fit_codebook(h, words) if h.shape[1] else h[:1]
                            for h in (rows[:, :size // 2], rows[:, size // 2:]))
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            own, cells = np.zeros(len(sizes), dtype=np.int32), [[0]] * len(sizes)
            for size in np.unique(sizes):  # a dimension that the sample lacks has one cell
                if int(size) in books:
                    at = np.flatnonzero(sizes == size)
                    rows = block(batch["embedding"].take(pa.array(at)), int(size))
                    home, visits = cells_to_visit(rows / np.linalg.norm(rows, axis=1)[:, None], books[int(size)], radius)
                    own[at] = home
                    for i, found in zip(at, visits, strict=True):
                        cells[i] = found
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("group_id", "first_id", "copies", "embedding")), pa.array(own),
                 pa.array(cells, pa.list_(pa.int32()))],
                ["group_id", "vec_id", "copies", "embedding", "home", "cells"])

    kind = dict(vectors.dtypes)["embedding"]
    homed = staged(map_batches(
        same.withColumn("size", F.size("embedding")), visit,
        f"group_id long, vec_id long, copies long, embedding {kind}, home int, cells array<int>"), "homed-vectors")

    parts = homed.groupBy("group_id", F.col("home").alias("cell")).agg(
        F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    columns = ["group_id", "cell", "part", "visits", "vec_id", "copies", "home", "embedding"]
    members = homed.withColumn("cell", F.col("home")).join(parts, ["group_id", "cell"]).select(
        "*", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), F.lit(0).alias("visits"))
    visitors = homed.withColumn("cell", F.explode("cells")).join(parts, ["group_id", "cell"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("visits"))
    streams = members.select(columns).union(visitors.select(columns)) \
        .repartition("group_id", "cell", "part").sortWithinPartitions("group_id", "cell", "part", "visits")
    found = staged(map_batches(streams, _compare(cosine), "vec_id long, links long, head long"), "vector-links")

    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    named = (same.select("label", "embedding", "first_id", "copies").join(counts, "first_id", "left")
             .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left"))
    linked = vectors.withColumn("fit", fit).join(named.withColumn("fit", F.lit(True)), ["fit", "label", "embedding"], "left")
    component = F.coalesce("component", "first_id", "vec_id")
    return linked.select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings, linked within their label at a cosine of 0.98 or more."""
    return link_vectors(read_table(spark, root, "embeddings"))
