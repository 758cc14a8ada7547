"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Each anchor has a few positives, its best rows of the same label, and each positive
asks for the best rows of other labels within a window below its own score. The
windows overlap. Their upper limits cut the scores into disjoint slots, so a row
belongs to one slot only and every task keeps the best rows of each slot. A window
then is answered by merging the slots from its own limit downwards.

Anchors and rows are dealt into blocks and meet block by block, so no task holds
more than its anchors, what it has kept for them and one batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import map_batches, staged

POSITIVES, NEGATIVES = 5, 10
# Window of a negative's score, in hundredths of the positive's score.
WINDOW = (30, 90)
SCALE = 256
# Anchors that a task holds, and rows that it scores at a time.
ANCHORS, ROWS = 16_384, 1024
# Inner products below this are exact in double precision.
EXACT = 2 ** 53

KEPT = "anchor_id long, slot int, other_id long, score long"


class SlotBest:
    """The best rows of each slot of each anchor, fed with blocks of scores.

    ``limits`` has each anchor's upper limits in descending order and ``floors``
    the lowest score of use in each slot. Slot s holds scores up to limit s and
    above limit s + 1.
    """

    def __init__(self, limits: np.ndarray, floors: np.ndarray, keep: int):
        below = np.concatenate([limits[:, 1:] + 1, np.full((len(limits), 1), np.iinfo(np.int64).min)], axis=1)
        self.limits, self.least, self.keep = limits, np.maximum(floors, below), keep
        self.slot, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray) -> None:
        slots = self.limits.shape[1]
        found = [(self.slot, self.id, self.score)]
        for s in range(slots):
            row, column = np.nonzero(eligible & (scores <= self.limits[:, s, None]) & (scores >= self.least[:, s, None]))
            found.append((row * slots + s, ids[column], scores[row, column].astype(np.int64)))
        slot, other, score = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((other, -score, slot))
        slot, other, score = slot[order], other[order], score[order]
        starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else np.empty(0, np.int64)
        place = np.arange(len(slot)) - np.repeat(starts, np.diff(np.r_[starts, len(slot)]))
        best = place < self.keep
        self.slot, self.id, self.score = slot[best], other[best], score[best]
        # A full slot takes only scores as good as its last one, whose tie may have a greater id.
        last = place == self.keep - 1
        self.least.reshape(-1)[slot[last]] = score[last]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products, in 64-bit integers where doubles would not be exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return a.astype(np.float64) @ b.astype(np.float64).T if largest < EXACT else a @ b.T


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _select(keep: int, same_label: bool):
    """Rows come sorted by cell, its anchors before its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, best, slots = None, [], None, 1

        def kept() -> Iterator[pa.RecordBatch]:
            if best is not None and len(best.id):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[best.slot // slots]), pa.array((best.slot % slots).astype(np.int32)),
                     pa.array(best.id), pa.array(best.score)], ["anchor_id", "slot", "other_id", "score"])

        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                cells = np.stack([part[c].to_numpy() for c in ("size", "block", "chunk", "kind", "is_row")], axis=1)
                edges = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(1)])
                for first, last in zip(edges, [*edges[1:], len(cells)], strict=True):
                    rows, (*cell, is_row) = part.slice(first, last - first), map(int, cells[first])
                    if cell != at:
                        yield from kept()
                        at, held, best = cell, [], None
                    ids, labels, codes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["code"], cell[0])
                    if not is_row:
                        held.append((ids, labels, codes, rows["limits"].to_pylist(), rows["floors"].to_pylist()))
                        continue
                    if not held:
                        continue
                    if best is None:
                        anchors, anchor_labels, anchor_codes = (np.concatenate(x) for x in list(zip(*held, strict=True))[:3])
                        limits, floors = (np.array([row for h in held for row in h[i]], np.int64) for i in (3, 4))
                        best, slots = SlotBest(limits, floors, keep), limits.shape[1]
                    eligible = (anchor_labels[:, None] == labels) if same_label else (anchor_labels[:, None] != labels)
                    best.add(products(anchor_codes, codes), eligible & (anchors[:, None] != ids), ids)
        yield from kept()

    return run


def best_by_slot(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows of each anchor and slot: anchor_id, slot, other_id, score, rank.

    ``anchors`` has ``limits`` and ``floors`` besides the columns of ``rows``.
    """
    blocks = -(-anchors.count() // ANCHORS) or 1
    chunks = isqrt(rows.count()) // 8 + 1
    kind = F.col("label").cast("long") if same_label else F.lit(0).cast("long")
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(chunks))
    nothing = F.array().cast("array<long>")

    def cells(df: DataFrame, block, chunk, is_row: int, limits, floors) -> DataFrame:
        return df.select("size", block.alias("block"), "*").select(
            "size", "block", chunk.alias("chunk"), kind.alias("kind"), F.lit(is_row).alias("is_row"), "vec_id", "label", "code",
            limits.alias("limits"), floors.alias("floors"))

    every_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long")))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = cells(anchors, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)), every_chunk, 0, F.col("limits"), F.col("floors"))
    asked = cells(rows, every_block, dealt, 1, nothing, nothing)
    cell = ["size", "block", "chunk", "kind"]
    met = asking.union(asked).repartition(blocks * chunks, *cell).sortWithinPartitions(*cell, "is_row")
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return (map_batches(met, _select(keep, same_label), KEPT)
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= keep))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the positive's window.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, ``anchors`` has the
    ``vec_id`` of some of them; other columns are ignored. Components are scaled
    and rounded down, so scores are integers and ties are exact; they go to the
    smaller id. Positives share the anchor's label, negatives have another one
    and a score between ``window`` hundredths of the positive's, both included.

    The result has ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; positives without
    a negative have no row. Rows with a null id or label, or a vector that is
    null, empty or has null or non-finite components, take no part. Of rows that
    repeat an id, the smallest by label and vector counts. Vectors meet only
    others of their own length. Scores are 64-bit integers and wrap around beyond
    them, which takes components of billions.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    code = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = staged(usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), code.alias("code")).alias("row"))
                  .groupBy("vec_id").agg(F.min("row").alias("row"))
                  .select("vec_id", "row.*", F.size("row.code").cast("long").alias("size")), "hard-negative-rows")
    asking = rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")

    # For positives, one slot takes all scores.
    top, bottom = (F.array(F.lit(x).cast("long")) for x in (2 ** 63 - 1, -2 ** 63))
    near = staged(best_by_slot(asking.withColumns({"limits": top, "floors": bottom}), rows, positives, same_label=True)
                  .select("anchor_id", "rank", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Scores of at most 0 have no window below them but 0 itself. Unused slots stay empty.
    low, high = window
    span = near.where("positive_score >= 0").withColumns({
        "limit": F.expr(f"{high} * cast(positive_score AS decimal(20, 0)) div 100"),
        "floor": F.expr(f"({low} * cast(positive_score AS decimal(20, 0)) + 99) div 100")})
    by_anchor = span.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("limit", "floor")), asc=False).alias("spans"))
    unused = F.array_repeat(F.lit(-2 ** 62).cast("long"), F.lit(positives) - F.size("spans"))
    limited = asking.join(by_anchor.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns({
        "limits": F.concat("spans.limit", unused), "floors": F.concat("spans.floor", F.transform(unused, lambda x: -x))})
    slots = best_by_slot(limited.drop("spans"), rows, negatives, same_label=False)

    # A window holds the best of its own slot and of all below, down to its floor.
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("lost"), F.col("other_id").alias("negative_id")))).alias("kept"))
    answers = span.join(merged, "anchor_id").withColumn("kept", F.slice(F.filter(
        "kept", lambda x: (-x["lost"] <= F.col("limit")) & (-x["lost"] >= F.col("floor"))), 1, negatives))
    return answers.select("anchor_id", "positive_id", "positive_score", F.posexplode("kept").alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id", "positive_score",
        (-F.col("negative.lost")).alias("negative_score"))
