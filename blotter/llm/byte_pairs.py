"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside tasks.

Each partition keeps a small DuckDB database of the vocabulary and of every pair
of tokens that merge. A recursive query holds one row per token position of each
new word, joins neighbours with the merge table and contracts each word's
leftmost pair of minimum rank until no pair merges. Words seen before come from a
cache of bounded size, so a query's work follows the number of different words.
Decoding joins ids with the vocabulary and puts the bytes together in order.

A long run of letters without a space is encoded in overlapping parts. The
encoding of a text is right exactly if each two neighbouring tokens are the
encoding of their joint bytes, so two parts are joined at any token that both
hold at the same place. The time grows with the length of the run.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import map_batches, read_table

# Rust's \s is the White_Space property; this library's \s has a few more characters.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                 r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
# The same for ASCII texts, where plain ranges are faster than properties.
ASCII_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"""
                 r"""|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
CACHED_PIECES = 600_000
BATCH_CHARACTERS = 2_000_000
DECODED_TOKENS = 500_000
STEP = 64  # long pieces are encoded in parts of twice as many bytes
PARTS = 512  # encoded in one query

# A place is a word's number times 2^31 plus the byte offset in it; "best" is the
# merged token's id times 2^31 plus the offset of its first part, -1 at the start
# and null once no pair merges. "before" is the place of the token on the left.
# The rows of all rounds are held until the end, so long words take several queries.
ROUNDS = 32
OFFSET = (1 << 31) - 1  # no text is longer
MERGE_WORDS = f"""
WITH RECURSIVE state AS (
  SELECT (word << 31) + generate_subscripts(ids, 1) AS place, unnest(ids)::BIGINT AS token,
         -1::BIGINT AS best, NULL::BIGINT AS before, 0 AS round
  FROM words
  UNION ALL (
    WITH contracted AS (
      SELECT place, CASE WHEN place & {OFFSET} = best & {OFFSET} AND round > 0 THEN best >> 31 ELSE token END AS token, round
      FROM state
      WHERE best IS NOT NULL AND round <= {ROUNDS}
            AND (round = 0 OR before IS NULL OR before <> (place >> 31 << 31) + (best & {OFFSET}))),
    neighbours AS (
      SELECT place, token, round, lag(place) OVER by_place AS before,
             CASE WHEN lead(place) OVER by_place >> 31 = place >> 31
                  THEN (token << 20) + lead(token) OVER by_place END AS tokens
      FROM contracted WINDOW by_place AS (ORDER BY place)),
    pairs AS (SELECT place, token, before, merged, round FROM neighbours LEFT JOIN {{merges}} USING (tokens)),
    leftmost AS (
      SELECT place >> 31 AS word, min((merged << 31) + (place & {OFFSET})) AS best
      FROM pairs WHERE merged IS NOT NULL GROUP BY 1)
    SELECT place, token, best, before, round + 1 FROM pairs LEFT JOIN leftmost ON place >> 31 = word))
SELECT place >> 31 AS word, list(token::INTEGER ORDER BY place) AS ids, any_value(best) IS NULL AS finished
FROM state WHERE best IS NULL OR round = {ROUNDS + 1} GROUP BY 1
"""

DECODE_TEXTS = """
SELECT text, count(*) AS known, unhex(array_to_string(list(hex ORDER BY nth), '')) AS bytes
FROM (SELECT text, unnest(ids) AS id, generate_subscripts(ids, 1)::INTEGER AS nth FROM texts) JOIN vocabulary USING (id)
GROUP BY text
"""


class BytePairs:
    """A vocabulary of ranks (token bytes and ids) with its merge table."""

    def __init__(self, ranks: str):
        tokens = [line.split() for line in ranks.splitlines() if line]
        self.by_bytes = {base64.b64decode(t): int(i) for t, i in tokens}
        self.by_byte = np.array([self.by_bytes.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.sizes = np.zeros(max(self.by_bytes.values()) + 1, dtype=np.int64)
        self.sizes[list(self.by_bytes.values())] = list(map(len, self.by_bytes))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        self.db.register("ranks", pa.table({"bytes": pa.array(list(self.by_bytes), pa.binary()),
                                            "id": pa.array(list(self.by_bytes.values()), pa.int64())}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT hex(bytes) AS hex, id::INTEGER AS id FROM ranks")

    @cached_property
    def merges(self) -> str:
        """The table of token pairs that merge, made when a worker first encodes."""
        self.db.execute("""
            CREATE TABLE merges AS SELECT (a.id::BIGINT << 20) + b.id AS tokens, whole.id::BIGINT AS merged
            FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
            JOIN vocabulary a ON a.hex = left(whole.hex, cut) JOIN vocabulary b ON b.hex = substr(whole.hex, cut + 1)""")
        return "merges"

    def _merge(self, pieces: Iterable[str]) -> None:
        """Add pieces to the cache; a piece that is a token itself is not merged."""
        names, rest = [], []
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if (token := self.by_bytes.get(raw)) is not None:
                self.pieces[piece] = token.to_bytes(4, "little")
            elif len(raw) > 4 * STEP:
                self.pieces[piece] = self._merge_long(raw)
            else:
                names.append(piece)
                rest.append(raw)
        self.pieces.update(zip(names, self._merge_words(rest), strict=True))

    def _merge_words(self, raws: list[bytes]) -> list[bytes]:
        """The token ids of each word, four bytes each."""
        merged = [b""] * len(raws)
        words = np.arange(len(raws))
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, raws)]).astype(np.int32)),
                                       pa.array(self.by_byte[np.frombuffer(b"".join(raws), dtype=np.uint8)]))
        while len(words):
            self.db.register("words", pa.table({"word": pa.array(words), "ids": ids}))
            found = self.db.sql(MERGE_WORDS.format(merges=self.merges)).to_arrow_table().combine_chunks()
            done = found.filter(found["finished"])
            lists = done["ids"].combine_chunks()
            flat, ends = lists.flatten().to_numpy().tobytes(), np.cumsum([0, *lists.value_lengths().to_numpy()]) * 4
            for word, start, end in zip(done["word"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                merged[word] = flat[start:end]
            unfinished = found.filter(pc.invert(found["finished"]))
            words, ids = unfinished["word"].to_numpy(), unfinished["ids"]
        return merged

    def _merge_long(self, raw: bytes) -> bytes:
        """The token ids of one long piece, joined from those of its parts.

        Each part starts in the middle of the one before. Should the two share no
        token, as in periodic text, the next part starts where a token does, further
        back each time, until they do."""
        known: dict[bytes, bytes] = {}

        def encoded(start: int, end: int) -> tuple[list[int], list[int]]:
            if raw[start:end] not in known:
                ahead = {raw[start:end]}
                if start % STEP == 0:  # a regular part, and so are those that follow
                    ahead |= {raw[i:i + 2 * STEP] for i in range(start, min(start + PARTS * STEP, len(raw)), STEP)}
                    known.clear()
                known.update(zip(ahead, self._merge_words(list(ahead)), strict=True))
            ids = np.frombuffer(known[raw[start:end]], dtype="<i4")
            return (start + np.cumsum([0, *self.sizes[ids[:-1]]])).tolist(), ids.tolist()

        end = 2 * STEP
        places, tokens = encoded(0, end)
        while end < len(raw):
            start, back = end - STEP, STEP
            while True:
                more_places, more_tokens = encoded(start, end + STEP)
                more = dict(zip(more_places, more_tokens, strict=True))
                first = bisect_left(places, start)
                shared = next((i for i in range(first, len(places)) if more.get(places[i]) == tokens[i]), None)
                if shared is None and start > 0:
                    start = places[bisect_right(places, max(end - back, 0)) - 1]
                    back *= 2
                    continue
                cut = 0 if shared is None else shared
                skip = 0 if shared is None else bisect_left(more_places, places[shared])
                places[cut:], tokens[cut:] = more_places[skip:], more_tokens[skip:]
                break
            end += STEP
        return np.array(tokens, dtype="<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text, with no special tokens."""
        split = [self.split_ascii(text) if text.isascii() else self.split(text) for text in texts]
        if len(self.pieces) > CACHED_PIECES:
            self.pieces = {}
        self._merge(set().union(*split) - self.pieces.keys())
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), dtype="<i4") for pieces in split]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of token ids; unknown ids are an error."""
        if len(texts) == 1 and len(texts[0]) > DECODED_TOKENS:  # a very long text, part by part
            parts = range(0, len(texts[0]), DECODED_TOKENS)
            return [b"".join([self.decode([texts[0][i:i + DECODED_TOKENS]])[0] for i in parts])]
        self.db.register("texts", pa.table({"text": pa.array(range(len(texts)), pa.int64()), "ids": _int_lists(texts)}))
        found = self.db.sql(DECODE_TEXTS).to_arrow_table()
        if sum(found["known"].to_pylist()) != sum(map(len, texts)):
            raise ValueError("token ids outside the vocabulary")
        decoded = dict(zip(found["text"].to_pylist(), found["bytes"].to_pylist(), strict=True))
        return [decoded.get(i, b"") for i in range(len(texts))]


_codecs: dict[str, BytePairs] = {}


def _codec(ranks: str) -> BytePairs:
    """One codec per worker process, kept between its tasks."""
    if ranks not in _codecs:
        _codecs.clear()
        _codecs[ranks] = BytePairs(ranks)
    return _codecs[ranks]


def _groups(sizes: list[int]) -> Iterator[slice]:
    """Consecutive rows with about BATCH_CHARACTERS in sum."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= BATCH_CHARACTERS or i == len(sizes) - 1:
            yield slice(start, i + 1)
            start, total = i + 1, 0


def _int_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of ``text`` for every row; other columns are ignored.

    ``ranks`` is the text of a rank file: base64 token bytes and id on each line.
    Null and empty texts give no ids. Rows with null or repeated ids are encoded
    like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for rows in _groups([len(t) for t in texts]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], _int_lists(codec.encode(texts[rows]))], ["doc_id", "ids"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of every row; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            sizes = [4 * (n or 0) for n in batch["ids"].value_lengths().to_pylist()]
            for rows in _groups(sizes):
                ids = batch["ids"][rows]
                flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *(n // 4 for n in sizes[rows])])
                decoded = codec.decode([flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], ids, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded binary")


def round_trip_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"),
              encoding="ascii") as file:
        ranks = file.read()
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
