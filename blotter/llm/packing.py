"""Packing tokenised documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into whole sequences plus one first,
shorter piece. What remains is bin packing over whole-number lengths, so the
number of pieces of each length describes the instance completely: that table
has at most one row per length and bucket at any input size, and it is all that
the driver sees.

The instance is first reduced by dominance (Martello and Toth): starting from
the longest piece, a set that provably is at least as good as every other set
holding that piece is fixed for all pieces of these lengths at once. The
remainder is packed best-fit, longest first.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import map_batches, read_table, staged

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces of one length are numbered within this many buckets, so that a length
# shared by a third of all pieces is not numbered by one task.
RANK_BUCKETS = 32
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

Group = tuple[int, list[tuple[int, int]]]  # number of equal bins, (length, pieces of it) in each

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_level_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file.

    Such files write every byte as one printable character: printable Latin-1
    bytes stand for themselves, the others follow from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = json.loads(tokenizer_json)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(to_byte[c] for c in token): i
            for token, i in tokenizer["model"]["vocab"].items() if token not in special}


def byte_level_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer file. Like the library
    that writes such files, it takes an added token's text for that token."""
    added = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, special_tokens=added, mergeable_ranks=byte_level_ranks(tokenizer_json))


def cut(n_tokens: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``size``."""
    start, length = 0, (n_tokens - 1) % size + 1
    while start < n_tokens:
        yield start, length
        start, length = start + length, size


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """The pieces of every document's token ids, each document ended by END_ID.

    A null text counts as empty and gives one piece of one token. Rows with a
    null or repeated ``doc_id`` give pieces like any others. ``with_ids`` adds
    the ids as little-endian unsigned 32-bit integers.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary.value)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "", allowed_special="all")
                ids.append(END_ID)
                raw = memoryview(array("I", ids).tobytes())
                for k, (start, length) in enumerate(cut(len(ids), size)):
                    part = raw[4 * start:4 * (start + length)]
                    row = (doc_id, k, start, length, zlib.crc32(part))
                    out.append((*row, bytes(part)) if with_ids else row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), encode, PIECE_SCHEMA + ", ids binary" * with_ids)


def reduce_by_dominance(counts: dict[int, int], size: int) -> tuple[list[Group], dict[int, int]]:
    """Fix sets that dominate every other set with their longest piece.

    With ``free`` tokens left beside the longest piece, its best partner is the
    longest piece that fits, if that fills the sequence, if no two pieces fit
    together, or if at most two fit and no two are longer than it. If nothing
    fits, the piece stays alone. Each case holds for as long as pieces of both
    lengths are left, so equal pieces are fixed together.
    """
    left, fixed = {w: n for w, n in counts.items() if n}, []
    lengths = sorted(left)

    def take(w: int, n: int) -> None:
        left[w] -= n
        if not left[w]:
            lengths.remove(w)

    def smallest(but: int, k: int) -> list[int]:
        """The k smallest pieces, without one piece of length ``but``."""
        out: list[int] = []
        for w in lengths:
            out += [w] * min(k - len(out), left[w] - (w == but))
            if len(out) == k:
                break
        return out

    def best_pair(free: int, but: int) -> int:
        usable = [w for w in lengths if w <= free and left[w] > (w == but)]
        best, lo, hi = 0, 0, len(usable) - 1
        while lo <= hi:
            a, b = usable[lo], usable[hi]
            if a + b > free:
                hi -= 1
                continue
            if lo < hi or left[a] - (a == but) > 1:
                best = max(best, a + b)
            lo += 1
        return best

    for longest in sorted(left, reverse=True):
        while left[longest]:
            free, least = size - longest, smallest(longest, 3)
            if not least or least[0] > free:
                fixed.append((left[longest], [(longest, 1)]))
                take(longest, left[longest])
                break
            at = bisect_right(lengths, free) - 1
            if lengths[at] == longest and left[longest] == 1:
                at -= 1
            partner = lengths[at]
            if not (partner == free or sum(least[:2]) > free or len(least) < 2
                    or (len(least) < 3 or sum(least) > free) and partner >= best_pair(free, longest)):
                break
            if partner == longest:
                n = left[longest] // 2
                fixed.append((n, [(longest, 2)]))
                take(longest, 2 * n)
            else:
                n = min(left[longest], left[partner])
                fixed.append((n, [(longest, 1), (partner, 1)]))
                take(longest, n)
                take(partner, n)
    return fixed, {w: n for w, n in left.items() if n}


def best_fit(counts: dict[int, int], size: int) -> list[Group]:
    """Best-fit packing, longest first; equal sequences are handled as one group."""
    spaces: list[int] = [size]  # free space of open sequences, ascending; `size` is a new one
    groups: dict[int, list[Group]] = {}
    for w in sorted(counts, reverse=True):
        n = counts[w]
        while n:
            free = spaces[bisect_left(spaces, w)]
            fit = free // w
            if free == size:
                bins, inside = max(1, n // fit), []
            else:
                bins, inside = groups[free].pop()
                used = min(bins, max(1, n // fit))
                if used < bins:
                    groups[free].append((bins - used, inside))
                bins = used
                if not groups[free]:
                    del groups[free]
                    spaces.remove(free)
            each = min(fit, n)
            n -= bins * each
            rest = free - each * w
            if rest not in groups:
                groups[rest] = []
                insort(spaces, rest)
            groups[rest].append((bins, [*inside, (w, each)]))
    return [g for same in groups.values() for g in same]


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Group]:
    fixed, rest = reduce_by_dominance(counts, size)
    return fixed + best_fit(rest, size)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, start, length, ...).

    ``pieces`` is read twice and should be a written table.
    """
    spark = pieces.sparkSession
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_BUCKETS)))
    # At most size * RANK_BUCKETS rows.
    tally = sorted(dealt.groupBy("length", "bucket").count().collect())
    totals: dict[int, int] = {}
    offsets = []
    for length, bucket, n in tally:
        offsets.append((length, bucket, totals.get(length, 0)))
        totals[length] = totals.get(length, 0) + n
    ranges, taken, sequence = [], dict.fromkeys(totals, 0), 0
    for bins, inside in pack_lengths(totals, size):
        at = 0
        for length, each in inside:
            ranges.append((length, taken[length], taken[length] + bins * each, each, sequence, at))
            taken[length] += bins * each
            at += each * length
        sequence += bins
    before = spark.createDataFrame(pd.DataFrame(offsets, columns=["length", "bucket", "before"], dtype="int64"),
                                   "length long, bucket long, before long")
    plan = spark.createDataFrame(
        pd.DataFrame(ranges, columns=["length", "first", "end", "each", "sequence", "at"], dtype="int64"),
        "length long, first long, end long, each long, sequence long, at long")
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(order) - F.lit(1))
              .join(F.broadcast(before), ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first AND rank < end")
    return placed.select(
        *pieces.columns,
        F.expr("sequence + (rank - first) DIV each").alias("sequence_id"),
        F.expr("at + (rank - first) % each * length").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each piece of every document with the sequence and the offset it is packed at."""
    return place_pieces(staged(tokenized_pieces(docs, tokenizer_json, size), "pieces"), size)


def packed_sequences(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, ready for training.

    ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    placed = place_pieces(staged(tokenized_pieces(docs, tokenizer_json, size, with_ids=True), "pieces"), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most `size` pieces
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))


def read_tokenizer(folder: str | None, name: str) -> str:
    """A tokenizer file's text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"),
                          read_tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
