"""Texts scored by a word bigram model with deleted interpolation.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and an even share for each known
word and one unknown. The mixture's weights depend on how frequent the preceding
word is and are learned by expectation-maximisation, with each occurrence
deleted from the counts in turn.

Counting and scoring share one exchange. Tasks turn texts into blocks of tokens
and ask for the corpus counts of each block's different words and pairs; the
answers come back per block. A word that fills the corpus costs each block one
entry, and every group of questions has a bounded share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.shingles import BLOCK_WORDS, mix, run_hashes, words_of
from blotter.llm.tables import map_batches, read_table, ship_package, staged

BLOCK_BYTES = 12_000_000
# Words and pairs that one group of questions asks for, on average at most.
GROUP_TOKENS = 1 << 21
CONTEXTS = 48  # classes of context frequency: its number of binary digits
RATIO_STEPS = 4  # for each doubling, when weights are learned
END = np.uint64(0)
WORDS, PAIRS, TOTALS = 0, 1, 2

BLOCK_SCHEMA = "block long, kind int, bucket int, doc_ids array<long>, sizes binary, trains binary, keys binary, data binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed unsigned 64-bit integers, byte by byte of the same weight."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def word_hashes(text: str | None) -> np.ndarray:
    """The hashes of a text's words in order, then END."""
    words = words_of(text)
    parts = [run_hashes(words[i:i + BLOCK_WORDS], 1) for i in range(0, len(words), BLOCK_WORDS)]
    return np.concatenate([*parts, np.array([END])])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, weight = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        hashes = np.concatenate([h for *_, h in held])
        keys, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return pa.RecordBatch.from_pylist([{
            "block": number, "kind": -1, "bucket": -1, "doc_ids": [d for d, *_ in held],
            "sizes": np.array([len(h) for *_, h in held]).tobytes(),
            "trains": np.array([t for _, t, _ in held], dtype=bool).tobytes(),
            "keys": keys[order].tobytes(), "data": _pack(rank[tokens])}], schema=_arrow_schema())

    for batch in batches:
        for doc_id, trains, text in zip(batch["doc_id"].to_pylist(), batch["trains"].to_pylist(), batch["text"], strict=True):
            hashes = word_hashes(text.as_py())
            held.append((doc_id, bool(trains), hashes))
            weight += 6 * len(hashes)
            if weight >= BLOCK_BYTES:
                yield block()
                number, held, weight = number + 1, [], 0
    if held:
        yield block()


def _arrow_schema() -> pa.Schema:
    binary = [(c, pa.binary()) for c in ("sizes", "trains", "keys", "data")]
    return pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()),
                      ("doc_ids", pa.list_(pa.int64())), *binary])


class Block:
    """A block's tokens, and its different words and pairs in the order of their questions."""

    def __init__(self, row: dict, buckets: int):
        self.doc_ids, self.sizes = row["doc_ids"], np.frombuffer(row["sizes"], dtype=np.int64)
        self.trains = np.frombuffer(row["trains"], dtype=bool)
        words, self.tokens = np.frombuffer(row["keys"], dtype=np.uint64), _unpack(row["data"])
        self.starts = np.r_[0, np.cumsum(self.sizes)[:-1]]
        self.before = np.r_[0, self.tokens[:-1]]
        self.before[self.starts] = np.flatnonzero(words == END)[0]
        codes, self.pair_of = np.unique(self.before * len(words) + self.tokens, return_inverse=True)
        pairs = mix(mix(words[codes // len(words)]) + words[codes % len(words)])
        self.keys = {WORDS: words, PAIRS: pairs}
        self.order, self.cuts = {}, {}
        for kind, keys in self.keys.items():
            bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
            self.order[kind] = np.argsort(bucket, kind="stable")
            self.cuts[kind] = np.r_[0, np.cumsum(np.bincount(bucket, minlength=buckets))]

    def questions(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(kind, bucket, keys, training occurrences in this block)"""
        trains = np.repeat(self.trains, self.sizes)
        for kind, of in ((WORDS, self.tokens), (PAIRS, self.pair_of)):
            counts = np.bincount(of[trains], minlength=len(self.keys[kind]))[self.order[kind]]
            keys, cuts = self.keys[kind][self.order[kind]], self.cuts[kind]
            for bucket in np.flatnonzero(np.diff(cuts)):
                at = slice(cuts[bucket], cuts[bucket + 1])
                yield kind, int(bucket), keys[at], counts[at]

    def counts(self, answers: dict[tuple[int, int], bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: occurrences of its pair, of the word before it and of itself."""
        found = {}
        for kind, order in self.order.items():
            found[kind] = np.zeros(len(order), dtype=np.int64)
            for bucket in np.flatnonzero(np.diff(self.cuts[kind])):
                at = slice(self.cuts[kind][bucket], self.cuts[kind][bucket + 1])
                found[kind][order[at]] = _unpack(answers[kind, int(bucket)])
        return found[PAIRS][self.pair_of], found[WORDS][self.before], found[WORDS][self.tokens]


def _ask(buckets: int):
    schema = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()),
                        ("keys", pa.binary()), ("data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, bucket, keys, counts in Block(row, buckets).questions():
                    yield pa.RecordBatch.from_pylist([{
                        "kind": kind, "bucket": bucket, "block": row["block"], "keys": keys.tobytes(), "data": _pack(counts)}], schema=schema)

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Sum the counts of all blocks for a bucket, and send each block those it asked for."""
    kind, bucket = asked["kind"][0].as_py(), asked["bucket"][0].as_py()
    keys = [np.frombuffer(k, dtype=np.uint64) for k in asked["keys"].to_pylist()]
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack(d) for d in asked["data"].to_pylist()])
    totals = np.zeros(which.max() + 1, dtype=np.int64)
    np.add.at(totals, which, counts)
    ends = np.cumsum([0, *map(len, keys)])
    rows = [{"block": block, "kind": kind, "bucket": bucket, "data": _pack(totals[which[a:b]])}
            for block, a, b in zip(asked["block"].to_pylist(), ends[:-1], ends[1:], strict=True)]
    if kind == WORDS:
        rows.append({"block": None, "kind": TOTALS, "bucket": bucket,
                     "data": np.array([totals.sum(), (totals > 0).sum()]).tobytes()})
    return pa.Table.from_pylist(rows, schema=pa.schema(
        [("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("data", pa.binary())]))


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """Context class, and the estimates from pairs and from words."""
    kind = np.frexp(np.maximum(context, 0).astype(np.float64))[1].clip(0, CONTEXTS - 1)
    return kind, np.where(context > 0, pair / np.maximum(context, 1), 0.0), word / max(total, 1)


def _with_answers(buckets: int):
    """Rows come sorted by block, answers before the block's own row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        answers: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["last"]:
                    block = Block(row, buckets)
                    yield block, block.counts(answers)
                    answers = {}
                else:
                    answers[row["kind"], row["bucket"]] = row["data"]

    return run


def fit_weights(seen: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and even estimates for each class of contexts.

    ``seen`` has rows (context class, step of the pair estimate, step of the
    word estimate, number), where steps count from the even estimate and -1000
    stands for 0.
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)
    kind, number = seen[:, 0].astype(int), seen[:, 3]
    odds = np.stack([*(np.where(seen[:, c] <= -1000, 0.0, 2.0 ** (seen[:, c] / RATIO_STEPS)) for c in (1, 2)),
                     np.ones(len(seen))], axis=1)
    for _ in range(rounds):
        shares = weights[kind] * odds
        shares *= (number / shares.sum(1))[:, None]
        sums = np.stack([np.bincount(kind, shares[:, c], CONTEXTS) for c in range(3)], axis=1).astype(np.float64)
        # One observation for the even estimate keeps every word possible.
        sums += np.array([0, 0, 1.0])
        weights = np.where(sums.sum(1, keepdims=True) > 1.5, sums / sums.sum(1, keepdims=True), weights)
    return weights


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of every text under a model of the rows where ``trains`` holds.

    ``docs`` has ``doc_id`` and ``text``. Each row gives ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (word counts plus one) and ``score`` (the
    mixture). Null and blank texts consist of their end alone. Null and repeated
    ids are scored row by row, and a null ``trains`` counts as false.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"), "text")
    blocks = staged(map_batches(rows, _blocks, BLOCK_SCHEMA), "token-blocks")
    tokens = blocks.select(F.sum(F.length("data"))).first()[0] or 0
    buckets = max(8, -(-tokens // GROUP_TOKENS))

    ship_package(spark)
    asked = map_batches(blocks, _ask(buckets), "kind int, bucket int, block long, keys binary, data binary")
    answers = staged(asked.groupBy("kind", "bucket").applyInArrow(
        _answer, "block long, kind int, bucket int, data binary"), "token-counts")
    totals = [np.frombuffer(bytes(r["data"]), dtype=np.int64) for r in answers.where(F.col("kind") == TOTALS).select("data").collect()]
    total, known = (int(n) for n in np.sum([[0, 0], *totals], axis=0))
    even = 1 / (known + 1)
    join = _with_answers(buckets)

    # Blocks with their answers, in one exchange.
    met = (blocks.withColumn("last", F.lit(1))
           .unionByName(answers.where("block IS NOT NULL").withColumn("last", F.lit(0)), allowMissingColumns=True)
           .repartition("block").sortWithinPartitions("block", "last"))

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (pair, context, word) in join(batches):
            trained = np.repeat(block.trains, block.sizes)
            kind, *estimates = _estimates(*(c[trained] - 1 for c in (pair, context, word)), total - 1)
            with np.errstate(divide="ignore"):
                steps = [np.where(e > 0, np.rint(RATIO_STEPS * np.log2(e / even)), -1000) for e in estimates]
            seen, number = np.unique(np.stack([kind, *steps], axis=1).astype(np.int64), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*seen.T, number)], ["kind", "pair", "word", "number"])

    observed = map_batches(met, observe, "kind long, pair long, word long, number long")
    seen = observed.groupBy("kind", "pair", "word").agg(F.sum("number")).collect()
    weights = fit_weights(np.array(seen, dtype=np.float64).reshape(-1, 4))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (pair, context, word) in join(batches):
            kind, of_pair, of_word = _estimates(pair, context, word, total)
            mixed = np.log10(weights[kind, 0] * of_pair + weights[kind, 1] * of_word + weights[kind, 2] * even)
            base = np.log10((word + 1) / (total + known + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids, pa.int64()), pa.array(block.sizes),
                 *(pa.array(np.add.reduceat(x, block.starts)) for x in ((word > 0).astype(np.int64), base, mixed))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = map_batches(met, score,
                         "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    """One document in seven is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a model of those not held out."""
    scored = score_texts(read_table(spark, root, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
