"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

A document's id picks a position on a ring of fixed size. Every shard owns many
virtual nodes on the ring, and a document goes to the first virtual node
clockwise whose shard still has room. Each shard's room is its even share of
the rows, so counts differ by at most one, and most documents keep their shard
when the number of shards changes.

Only counts per ring position reach the driver (at most RING_SIZE rows at any
input size). Rows are placed by joining them with that plan.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import read_table

RING_SIZE = 1 << 16
VIRTUAL_NODES = 128


def plan_ring(counts: dict[int, int], shards: int,
              virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows counted at each ring position to shards.

    Returns (position, first rank, end rank, shard, slot of the first rank):
    rows of a position are ranked from 0, and slots count up within a shard.
    """
    nodes = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") % RING_SIZE, s)
                   for s in range(shards) for v in range(virtual_nodes))
    places = [p for p, _ in nodes]
    share, extra = divmod(sum(counts.values()), shards)
    room = [share + (s < extra) for s in range(shards)]
    used = [0] * shards
    # skip[i] leads towards the first node at or after i whose shard had room.
    skip = list(range(len(nodes)))

    def with_room(i: int) -> int:
        path = []
        while True:
            if skip[i] != i:
                path.append(i)
                i = skip[i]
            elif room[nodes[i][1]] == 0:
                path.append(i)
                i = skip[i] = (i + 1) % len(nodes)
            else:
                break
        for p in path:
            skip[p] = i
        return i

    plan = []
    for position in sorted(counts):
        left, rank = counts[position], 0
        node = bisect_left(places, position) % len(nodes)
        while left:
            node = with_room(node)
            shard = nodes[node][1]
            n = min(left, room[shard])
            plan.append((position, rank, rank + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
            rank, left = rank + n, left - n
    return plan


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id",
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within a shard) to every row.

    ``rows`` must not have columns of these two names. Rows with a null key are
    placed like any others, from the ring position of null; repeated rows are
    placed one by one. An empty table gives an empty result.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                        F.pmod(F.xxhash64(key), F.lit(RING_SIZE)).cast("int").alias("position"))
    counts = {r["position"]: r["count"] for r in keyed.groupBy("position").count().collect()}
    plan = pd.DataFrame(plan_ring(counts, shards, virtual_nodes),
                        columns=["position", "first", "end", "shard", "slot_from"], dtype="int64")
    plan = rows.sparkSession.createDataFrame(
        plan, "position int, first long, end long, shard int, slot_from long")
    order = Window.partitionBy("position").orderBy(F.xxhash64("key"), "key", F.xxhash64("row"))
    ranked = keyed.withColumn("rank", F.row_number().over(order) - F.lit(1))
    # The plan is bounded by the ring, not by the rows.
    placed = ranked.join(F.broadcast(plan), "position").where("rank >= first AND rank < end")
    return placed.select("row.*", "shard", (F.col("slot_from") + F.col("rank") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with its size in bytes plus one and its checksum."""
    text = F.col("text")
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
