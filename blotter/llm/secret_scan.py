"""Secrets in texts: fixed formats, and random-looking strings by character models.

Fixed formats are found by patterns. Other long runs of key-like characters are
judged by two Markov models of character pairs, one of random strings and one of
ordinary identifiers, words and numbers. A run counts as a secret if the log
ratio of its likelihoods exceeds the prior odds against it. The models are
counted from labelled strings; the corpus labels its own: what the fixed formats
find is random, and every other run is ordinary.

Everything is a column expression, and nothing is shuffled but the models'
counts, of which there are at most two for each pair of ASCII characters.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that holds the secret, and the group's least length. The
# least lengths of the last two are part of the pattern, which finds the same
# runs faster, as a shorter run has no longer one inside it.
FORMATS = [
    ("assign", ASSIGN, 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RUN = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE_RUN = r"[A-Za-z0-9+/_=-]{8,}"
# The models learn from at most this many documents.
SAMPLE_DOCS = 50_000
MASK = "[secret]"

SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def _total_length(strings: Column) -> Column:
    return F.aggregate(strings, F.lit(0), lambda total, s: total + F.length(s))


def spans_of(text: Column, pattern: str, kind: str, rank: int, keep: Column | None = None) -> Column:
    """Leftmost matches as (start, rank, kind, end), in characters.

    The text between matches gives their places. ``keep`` is an array of flags
    for the matches; those flagged false are dropped.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    starts = F.transform(found, lambda _, i: _total_length(F.slice(between, 1, i + 1)) + _total_length(F.slice(found, 1, i)))
    spans = F.zip_with(starts, found, lambda start, s: F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start + F.length(s)).alias("end")))
    if keep is not None:
        spans = F.filter(spans, lambda _, i: F.get(keep, i))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>")).cast(f"array<{SPAN}>")


def format_spans(text: Column) -> Column:
    """Spans of the fixed formats, by start and then by the order of the formats."""
    kinds = []
    for rank, (kind, pattern, group, least) in enumerate(FORMATS):
        long_enough = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s: F.length(s) >= least)
        kinds.append(spans_of(text, pattern, kind, rank, long_enough))
    return F.array_sort(F.concat(*kinds))


def codes_of(run: Column) -> Column:
    return F.transform(F.split(run, ""), F.ascii)


def pair_models(samples: DataFrame) -> tuple[list[float], float]:
    """Log-likelihood ratios of character pairs, and the log odds against a random string.

    ``samples`` has ``run`` (ASCII) and ``random`` (1 or 0). The ratios lie at
    128 * first + second character, with one pseudo-count for each pair.
    """
    codes = samples.select("random", codes_of(F.col("run")).alias("codes"))
    pairs = codes.select("random", F.explode(F.zip_with(
        F.expr("slice(codes, 1, greatest(size(codes) - 1, 0))"), F.expr("slice(codes, 2, greatest(size(codes) - 1, 0))"),
        lambda a, b: a * 128 + b)).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    sizes = {r["random"]: r["count"] for r in samples.groupBy("random").count().collect()}
    after = {(kind, a): sum(counts.get((kind, a * 128 + b), 0) for b in range(128)) for kind in (0, 1) for a in range(128)}
    ratios = [log((counts.get((1, pair), 0) + 1) / (after[1, pair // 128] + 64))
              - log((counts.get((0, pair), 0) + 1) / (after[0, pair // 128] + 64)) for pair in range(128 * 128)]
    return ratios, log((sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1))


def labelled_runs(docs: DataFrame) -> DataFrame:
    """Key-like runs of a bounded sample of documents, marked by the fixed formats."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    texts = docs.join(F.broadcast(ids), "doc_id", "left_semi").where("text IS NOT NULL").select("text")
    patterns = [(p, g) for _, p, g, _ in FORMATS]
    found = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g in patterns))
    rest = F.col("text")
    for pattern, _ in patterns:
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = F.regexp_extract_all(rest, F.lit(SAMPLE_RUN), F.lit(0))
    return texts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("random"), found.alias("runs")),
        F.struct(F.lit(0).alias("random"), ordinary.alias("runs")))).alias("side")) \
        .select("side.random", F.explode("side.runs").alias("run")).where("length(run) >= 8")


def random_spans(text: Column, base: Column, ratios: list[float], odds: float) -> Column:
    """Spans of long runs that the models find random and no fixed format covers."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    found = F.regexp_extract_all(text, F.lit(RUN), F.lit(0))

    def random(run: Column) -> Column:
        codes = codes_of(run)
        evidence = F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0), lambda total, i: total + F.element_at(
            table, F.element_at(codes, i) * 128 + F.element_at(codes, i + 1) + 1))
        return evidence > odds

    spans = spans_of(text, RUN, "random", len(FORMATS), F.transform(found, random))
    return F.filter(spans, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, base_spans: str = "base_spans",
                 spans: str = "spans") -> DataFrame:
    """``docs`` with ``base_spans`` (fixed formats) and ``spans`` (all), both sorted by start.

    Every row is kept with all its columns; if one bears such a name, pass another.
    ``samples`` trains the models (see ``pair_models``); by default the corpus
    does. Spans count characters from 0, with an exclusive end. Null and empty
    texts have no spans.
    """
    if taken := {c.lower() for c in docs.columns} & {base_spans.lower(), spans.lower()}:
        raise ValueError(f"columns already there: {', '.join(sorted(taken))}")
    ratios, odds = pair_models(labelled_runs(docs) if samples is None else samples)
    text = F.coalesce("text", F.lit(""))
    based = docs.withColumn(base_spans, format_spans(text))
    return based.withColumn(spans, F.array_sort(F.concat(
        base_spans, random_spans(text, F.col(base_spans), ratios, odds))))


def mask_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by MASK; other texts and columns stay."""
    unused = "_" * (1 + max(map(len, docs.columns)))  # longer than any name
    start = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring("text", state["done"] + 1, F.greatest(span["start"] - state["done"], F.lit(0)))
        fresh = span["start"] >= state["done"]
        return F.struct(F.greatest(state["done"], span["end"]).alias("done"),
                        F.when(fresh, F.concat(state["out"], before, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(f"{unused}spans", start, step, lambda s: F.concat(s["out"], F.expr("text").substr(s["done"] + 1, F.length("text"))))
    found = find_secrets(docs, samples, f"{unused}base", f"{unused}spans")
    return found.withColumn("text", F.when(F.size(f"{unused}spans") > 0, masked).otherwise(F.col("text"))).select(docs.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the fixed formats, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(number_of(kind) for kind, *_ in FORMATS),
                        F.sha2(_written(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
