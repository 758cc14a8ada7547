"""Set-similarity join of documents on word shingles, by PartEnum signatures.

Sets of similar size share a partition of the hashed shingle domain into cells
of about CELL_ELEMENTS shingles each, and every cell is split into three parts.
Each pair of the three parts that holds anything gives one signature, so two
sets share a signature wherever they differ in at most one shingle of a cell.
At the similarity threshold that happens in nearly half of all cells; with
CELLS cells a linked pair is missed with a chance of about 1 in 100,000, and
far less often above the threshold.

Copies are joined as one set. Within a signature, members are first paired with
the signature's first and last member. These pairs pass two exact bounds (sizes,
and the parity of hashed shingles) before their whole sets are compared, and
their links settle most signatures: all members are in one group. Where they are
not, every member is compared with all members of other groups. Members are split
into parts of bounded size, and the others stream past each part, so a hot
signature is shared by many tasks. The first such stream carries sketches only
and names the members with a partner inside both bounds; the second carries the
whole sets of these. Tasks report links that join groups, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.shingles import mix, shingles
from blotter.llm.tables import map_batches, read_table, staged

# Two sets link when 100 * |both| >= SIMILARITY * |either|.
SIMILARITY = 75
CELLS = 20
CELL_ELEMENTS = 6.0
# Sizes within this ratio form a band; sets that can link into the next band sign in both.
BAND_RATIO = 1.5
SKETCH_BITS = 1024
# Shingles that a part of a signature's members has on average at most.
PART_SHINGLES = 1 << 19

PROFILE_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, "
                  "sketch array<long>, signatures array<long>")


def band(size: float) -> int:
    return int(math.log(size) / math.log(BAND_RATIO) + 1e-9)


@lru_cache(maxsize=256)
def cells_of(band_no: int) -> tuple[int, np.ndarray]:
    """How often the domain is partitioned anew, and the borders of the parts of one partition."""
    share = min(1.0, CELL_ELEMENTS / BAND_RATIO ** (band_no + 0.5))
    cells = min(CELLS, int(1 / share + 1e-9))
    borders = (np.arange(3 * cells + 1) * (share / 3 * 2.0 ** 64)).clip(0, 2.0 ** 64 - 2048).astype(np.uint64)
    if cells * share > 1 - 1e-9:
        borders[-1] = np.uint64(2 ** 64 - 1)
    return -(-CELLS // cells), borders


def signatures(hashes: np.ndarray) -> np.ndarray:
    """The PartEnum signatures of a sorted set of hashes."""
    size = len(hashes)
    if not size:
        return hashes
    out = []
    for band_no in {band(size), band(max(1, size * 100 // SIMILARITY))}:
        rounds, borders = cells_of(band_no)
        for r in range(rounds):
            values = hashes if r == 0 else np.sort(mix(hashes ^ np.uint64(r * 0x9E3779B97F4A7C15 % 2 ** 64)))
            at = np.searchsorted(values, borders)
            sums = np.zeros(at[-1] + 1, dtype=np.uint64)
            np.cumsum(mix(values[:at[-1]]), out=sums[1:])
            sums = sums[at]
            count, total = np.diff(at).reshape(-1, 3), np.diff(sums).reshape(-1, 3)
            two = total.sum(axis=1, keepdims=True, dtype=np.uint64) - total
            label = np.arange(total.size, dtype=np.uint64) + np.uint64(1000 * (r + 1) + 100_000 * (band_no + 1))
            signed = mix(two + mix(label).reshape(-1, 3))
            out.append(signed[count.sum(axis=1, keepdims=True) > count])
    return np.concatenate(out)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit per slot: whether an odd number of hashes falls into it.

    Two sketches differ in no more bits than their sets differ in elements.
    """
    odd = np.bincount((hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch["text"]]
        ints = [pa.array(np.array([f(s) for s in sets], dtype=np.uint64).view(np.int64)) for f in (
            len, lambda s: mix(s).sum(dtype=np.uint64), lambda s: mix(~s).sum(dtype=np.uint64))]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *ints, _lists([parity_sketch(s) for s in sets]), _lists([signatures(s) for s in sets])],
            ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "signatures"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], _lists([shingles(text.as_py()) for text in batch["text"]])], ["doc_id", "shingles"])


def shared_signatures(profiles: DataFrame) -> DataFrame:
    """Each document's signatures that others share, with their first and last document and number of members."""
    signed = profiles.select("doc_id", F.explode("signatures").alias("signature"))
    ends = signed.groupBy("signature").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("members")).where("first < last")
    return signed.join(ends, "signature")


def candidate_pairs(shared: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs (a, b) of a signature's first or last document and another that pass both exact bounds."""
    pairs = shared.select(F.explode(F.array(
        F.struct(F.col("first").alias("a"), F.col("doc_id").alias("b")),
        F.struct(F.col("doc_id").alias("a"), F.col("last").alias("b")))).alias("pair")) \
        .select("pair.*").where("a < b").distinct()

    def side(name: str) -> DataFrame:
        return profiles.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("sketch").alias(f"sketch_{name}"))

    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, bits: total + bits)
    both = F.col("n_a") + F.col("n_b")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))
            .where((100 + SIMILARITY) * differing <= (100 - SIMILARITY) * both)
            .select("a", "b", "n_a", "n_b"))


def similar(shared: Column | np.ndarray, n_a: Column | np.ndarray, n_b: Column | int) -> Column | np.ndarray:
    return 100 * shared >= SIMILARITY * (n_a + n_b - shared)


class Sketches:
    """Some members of a signature; finds those with a partner of another group inside both bounds."""

    def __init__(self, rows: pa.Table):
        self.signature = rows["signature"][0].as_py()
        self.ids, self.groups, self.sizes = (rows[c].to_numpy().copy() for c in ("doc_id", "component", "n_shingles"))
        self.sketches = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
        self.named = np.zeros(len(rows), dtype=bool)

    def near(self, group: int, size: int, sketch: np.ndarray) -> np.ndarray:
        at = np.flatnonzero((self.groups != group) & (100 * np.minimum(self.sizes, size) >= SIMILARITY * np.maximum(self.sizes, size)))
        differing = np.bitwise_count(self.sketches[at] ^ sketch).sum(axis=1, dtype=np.int64)
        return at[(100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (self.sizes[at] + size)]

    def meet(self, others: Sketches, i: int) -> list[tuple[int, int]]:
        """The signature and id of row ``i`` of ``others`` and of its partners, each partner once."""
        at = self.near(others.groups[i], others.sizes[i], others.sketches[i])
        new = at[~self.named[at]]
        self.named[new] = True
        return [(self.signature, doc_id) for doc_id in [*self.ids[new].tolist(), *others.ids[i:i + 1].tolist()]] if len(at) else []


class Sets(Sketches):
    """The same with whole sets; joins groups by links."""

    def __init__(self, rows: pa.Table):
        super().__init__(rows)
        lists = rows["shingles"].combine_chunks()
        ends = np.cumsum([0, *lists.value_lengths().to_numpy()])
        flat = lists.flatten().to_numpy().view(np.uint64)
        self.sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        # Rows that repeat an id may differ in text, so sizes and sketches come from the set itself.
        self.sizes, self.sketches = np.diff(ends), np.stack([parity_sketch(s) for s in self.sets])
        self.joined: dict[int, int] = {}

    def meet(self, others: Sets, i: int) -> list[tuple[int, int]]:
        """Links from the group of row ``i`` of ``others`` to all other groups with a similar member."""
        group, hashes = int(others.groups[i]), others.sets[i]
        while group in self.joined:
            group = self.joined[group]
        at = self.near(group, len(hashes), others.sketches[i])
        if not len(at):
            return []
        values = np.concatenate([self.sets[j] for j in at])
        same = hashes[np.searchsorted(hashes, values).clip(max=len(hashes) - 1)] == values
        both = np.add.reduceat(same, np.r_[0, np.cumsum(self.sizes[at])[:-1]], dtype=np.int64)
        found = np.unique(self.groups[at[similar(both, self.sizes[at], len(hashes))]])
        self.groups[np.isin(self.groups, found)] = group
        self.joined.update(dict.fromkeys(found.tolist(), group))
        return [(group, other) for other in found.tolist()]


def _past_parts(kind: type[Sketches]):
    """Stream each part's visitors past its members; rows come sorted by part, members first."""

    def within(held: list[pa.RecordBatch]) -> tuple[Sketches, list[tuple[int, int]]]:
        part = kind(pa.Table.from_batches(held))
        names, which, counts = np.unique(part.groups, return_inverse=True, return_counts=True)
        # Every pair of groups has a side outside the largest one.
        outside, rows = np.flatnonzero(which != counts.argmax()), kind(pa.Table.from_batches(held))
        return part, [pair for i in outside for pair in part.meet(rows, i)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, part = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("signature", "part", "visits")], axis=1)
            starts, pairs = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]), []
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                if key != (new := tuple(keys[start][:2])):
                    pairs += within(held)[1] if held else []
                    key, held, part = new, [], None
                rows = batch.slice(start, end - start)
                if not keys[start][2]:
                    held.append(rows)
                    continue
                if held:
                    part, found = within(held)
                    pairs, held = pairs + found, []
                if part:
                    visitors = kind(pa.Table.from_batches([rows]))
                    pairs += [pair for i in range(len(rows)) for pair in part.meet(visitors, i)]
            yield output(pairs)
        if held:
            yield output(within(held)[1])

    def output(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def links_between(groups: DataFrame, shared: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join ``groups`` wherever documents of several groups share a signature."""
    grouped = profiles.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    # Up to three members have all been compared with the first and the last.
    members = shared.where("members > 3").select("signature", "doc_id").join(grouped, "doc_id")
    unsettled = members.groupBy("signature").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"),
        F.min("component").alias("first"), F.max("component").alias("last")).where("first < last").select("signature", "parts")
    members = staged(members.join(unsettled, "signature").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")), "unsettled-members")
    # Two parts meet once: in the higher one if their numbers add up to an odd sum, else in the lower one.
    met = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                   lambda part: (part == F.col("own")) | (((part + F.col("own")) % 2 == 1) == (part > F.col("own"))))

    def past_parts(rows: DataFrame, kind: type[Sketches]) -> DataFrame:
        streams = rows.withColumn("part", F.explode(met)).withColumn("visits", (F.col("part") != F.col("own")).cast("int")) \
            .drop("own", "parts").repartition("signature", "part").sortWithinPartitions("signature", "part", "visits")
        return map_batches(streams, _past_parts(kind), "a long, b long")

    members = members.join(profiles.select("doc_id", "sketch"), "doc_id")
    near = staged(past_parts(members, Sketches).distinct().toDF("signature", "doc_id"), "near-members")
    sets = map_batches(docs.join(near.select("doc_id").distinct(), "doc_id", "left_semi"), _sets,
                       "doc_id long, shingles array<long>")
    return past_parts(members.join(near, ["signature", "doc_id"], "left_semi").join(sets, "doc_id"), Sets)


def link_documents(docs: DataFrame) -> DataFrame:
    """Each document with its number of shingles and its group of linked documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The result
    has one row per row of ``docs``: ``doc_id``, ``n_shingles`` (0 for a null,
    empty or blank text, which links with nothing) and ``component_id``, the
    smallest ``doc_id`` reachable by links. A row without ``doc_id`` counts its
    shingles but joins no group; rows that repeat a ``doc_id`` are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = staged(map_batches(docs, _profiles, PROFILE_SCHEMA), "shingle-profiles")
    same = ["n_shingles", "set_a", "set_b"]
    classes = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    distinct = profiles.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    common = staged(shared_signatures(distinct), "shared-signatures")
    pairs = staged(candidate_pairs(common, distinct), "candidate-pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = map_batches(docs.join(wanted, "doc_id", "left_semi"), _sets, "doc_id long, shingles array<long>")
    sets = staged(sets, "candidate-sets")
    shared = F.size(F.array_intersect("set_of_a", "set_of_b")).cast("long")
    links = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
             .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
             .where(similar(shared, F.col("n_a"), F.col("n_b"))))
    groups = staged(connected_components(links), "first-groups")
    groups = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links_between(groups, common, distinct, docs)))
    return (profiles.select("doc_id", *same).join(classes, same, "left")
            .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
                    .alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that link to one of a smaller ``doc_id``; rows and columns stay as they are."""
    linked = link_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(linked, "doc_id", "left_anti").select(docs.columns)


def join_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents, grouped by links of at least 75 percent shared five-word shingles."""
    return link_documents(read_table(spark, root, "documents"))
