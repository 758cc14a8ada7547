"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Every short window of a document is compressed with both; the dictionary that
knows its wording gives the shorter result. A document's evidence is the mean
number of bytes above MARGIN that the toxic dictionary saves, and a logistic
curve, fitted on labelled documents judged by dictionaries that have not seen
them, turns it into a probability.

Both dictionaries end in the same ordinary wording, and only the words that
are typical of one class train their own part, so the
lengths of ordinary windows hardly differ.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.shingles import mix, shingles
from blotter.llm.tables import map_batches, read_table

# At most this many labelled documents of each class are used for fitting.
SAMPLE_DOCS = 4000
# A word or beginning of a word tells a class if it is in TIMES as large a share
# of its documents as of the others, and in more than chance would explain.
STEM_BYTES = (6, 8, 40)
TIMES = 6
CHANCE = 1e-4
WINDOW_BYTES = 64
OVERLAP_BYTES = 16
MARGIN = 1
OWN_BYTES = 1536
SHARED_BYTES = 12288


def windows(text: str | None) -> list[bytes]:
    raw = (text or "").lower().encode("utf-8", "surrogatepass")
    return [raw[i:i + WINDOW_BYTES + OVERLAP_BYTES] for i in range(0, len(raw), WINDOW_BYTES)]


def _trained(samples: list[bytes], size: int) -> bytes:
    """Dictionary content of exactly ``size`` bytes; too little text is used as it is."""
    joined = b"".join(samples)
    parts = [joined[i:i + 128] for i in range(0, len(joined), 128)]
    try:
        joined = zstandard.train_dictionary(size + 1024, parts).as_bytes()
    except zstandard.ZstdError:
        pass
    return joined[-size:].rjust(size, b"\0")


def telling_words(texts: list[list[bytes]], others: list[list[bytes]]) -> Iterator[list[bytes]]:
    """Each text's words that, or whose beginnings, are far more frequent here than in the other texts."""
    mine, other = (Counter(stem for words in side for stem in {w[:n] for w in words for n in STEM_BYTES})
                   for side in (texts, others))
    least = max(2, ceil(log(CHANCE) / log(len(texts) / (len(texts) + len(others)))))
    own = {stem for stem, n in mine.items()
           if n >= least and n * len(others) >= TIMES * (other[stem] + 1) * len(texts)}
    for words in texts:
        yield [w for w in words if any(w[:n] in own for n in STEM_BYTES)]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    split = [[t.lower().encode("utf-8", "surrogatepass").split() for t in texts] for texts in (toxic, ordinary)]
    own = [_trained([b" ".join([b"", *words, b""]) for words in telling_words(*sides) if words], OWN_BYTES)
           for sides in (split, split[::-1])]
    shared = _trained([b" ".join(words) for words in split[1]], SHARED_BYTES)
    return own[0] + shared, own[1] + shared


class CompressionDistance:
    def __init__(self, toxic: bytes, ordinary: bytes):
        parameters = zstandard.ZstdCompressionParameters(
            window_log=15, chain_log=15, hash_log=15, search_log=5, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=parameters).compress for d in (toxic, ordinary))

    def evidence(self, text: str | None) -> float:
        saved = [len(self.ordinary(w)) - len(self.toxic(w)) - MARGIN for w in windows(text)]
        return sum(s for s in saved if s > 0) / len(saved) if saved else 0.0


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic curve over the root of the evidence."""
    x = np.stack([np.ones(len(evidence)), np.sqrt(evidence)], axis=1)
    weights = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCS) -> tuple[list[str], list[str]]:
    """Toxic and ordinary texts, at most ``per_class`` of each, without near copies."""
    texts = []
    for toxic in (1, 0):
        ids = labels.where(F.col("toxic") == toxic).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = docs.join(F.broadcast(ids), "doc_id", "left_semi").where("text <> ''").select("doc_id", "text").collect()
        texts.append(without_copies([r["text"] for r in sorted(rows)]))
    return texts[0], texts[1]


def without_copies(texts: list[str]) -> list[str]:
    """Drop copies and near copies: texts that share one of three least shingles with an earlier one."""
    seen, kept = set(), []
    for text in texts:
        hashes = shingles(text)
        least = {(k, int(h.min())) for k, h in enumerate((hashes, mix(hashes), mix(~hashes)))} if len(hashes) else set()
        if not least & seen:
            kept.append(text)
        seen |= least
    return kept


def fit_model(docs: DataFrame, labels: DataFrame) -> tuple[tuple[bytes, bytes], tuple[float, float]] | None:
    """Both dictionaries and the curve; None without labelled texts of both classes."""
    toxic, ordinary = labelled_sample(docs, labels)
    if len(toxic) < 2 or len(ordinary) < 2:
        return None
    # Each half is judged by dictionaries of the other half; the final ones learn from both.
    evidence, marks = [], []
    for mine, other in ((0, 1), (1, 0)):
        distance = CompressionDistance(*train_dictionaries(toxic[other::2], ordinary[other::2]))
        evidence += [distance.evidence(t) for t in toxic[mine::2] + ordinary[mine::2]]
        marks += [1.0] * len(toxic[mine::2]) + [0.0] * len(ordinary[mine::2])
    return train_dictionaries(toxic, ordinary), fit_curve(np.array(evidence), np.array(marks))


def _scores(texts: pa.Array, distance: CompressionDistance, curve: tuple[float, float]) -> np.ndarray:
    evidence = np.array([distance.evidence(t.as_py()) for t in texts], dtype=np.float64)
    return 1 / (1 + np.exp(-np.clip(curve[0] + curve[1] * np.sqrt(evidence), -30, 30)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and the probability ``score`` that its text is toxic, for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are ignored).
    Null and empty texts score as texts without any evidence. Without labels of
    both classes every score is 0. Rows with null or repeated ids are scored
    like any others, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if (fitted := fit_model(docs, labels)) is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = CompressionDistance(*model.value[0])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(_scores(batch["text"], distance, model.value[1]))], ["doc_id", "score"])

    return map_batches(docs, run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns; see ``score_documents``."""
    if (fitted := fit_model(docs, labels)) is None:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = CompressionDistance(*model.value[0])
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], distance, model.value[1]) < least))

    return map_batches(docs, run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept out of all fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of the four fifths not held out."""
    scored = score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
