"""Allow and block rules for URLs by a sort-merge range join.

A host's labels in reverse order, each ended by a slash, form its key, so that
a rule for a host and all its subdomains covers one interval of keys. Rules and
hosts are dealt into the same key ranges and sorted; one sweep over a range
keeps a stack of the rules whose intervals are open, which are exactly those
that fit the current host. Every different host is swept once, however many
URLs it has, and its URLs then compare their paths with its few rules.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import map_batches, read_table

# Rule (host and start of the path) and verdict.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# What holds where no rule fits.
DEFAULT_VERDICT = "allow"
# Range borders come from at most this many hosts.
SAMPLE_HOSTS = 4096

URL_PARTS = r"://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_key(host: Column) -> Column:
    """``news.example.org`` as ``org/example/news/``; no host contains a slash."""
    return F.concat(F.concat_ws("/", F.reverse(F.split(host, r"\."))), F.lit("/"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by range and key, rules before hosts with the same key."""
    within, stack = None, []
    for batch in batches:
        hosts, rules = [], []
        for number, key, rule, host in zip(*(batch[c].to_pylist() for c in ("range", "key", "rule", "host")), strict=True):
            if number != within:
                within, stack = number, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append(rule)
            elif stack:
                hosts.append(host)
                rules.append([r for _, level in stack for r in level])
        if hosts:
            kind = pa.list_(pa.struct([("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(rules, kind)], ["host", "rules"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``rule`` (host, then the
    start of a path from its first slash) and ``verdict``; other columns are
    ignored. The longest fitting rule decides, of equal rules the first verdict
    in the alphabet. Without one, ``rule`` is null and ``default`` holds. A url
    that is null or has no ``://`` has an empty host and path. Rules with a null
    part or no host are ignored; null and repeated pages are judged row by row.
    """
    pages = pages.select(
        "page_id", F.coalesce(lower_ascii(F.regexp_extract("url", URL_PARTS, 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", URL_PARTS, 2), F.lit("")).alias("path"))
    hosts = pages.select("host").distinct().select(host_key(F.col("host")).alias("key"), "host")
    slash = F.concat("rule", F.lit("/"))
    rules = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").select(
        lower_ascii(F.substring_index(slash, "/", 1)).alias("host"), "rule", "verdict").where("host <> ''").select(
        host_key(F.col("host")).alias("key"),
        F.struct(F.expr("substr(rule, length(host) + 1)").alias("path"), "rule", "verdict").alias("rule")).distinct()

    sample = sorted(r["key"] for r in hosts.orderBy(F.xxhash64("host")).limit(SAMPLE_HOSTS).select("key").collect())
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_pylist()
            if "host" in batch.schema.names:
                found = [[bisect_right(borders, key)] for key in keys]
            else:  # a rule goes to every range that its interval meets
                found = [list(range(bisect_right(borders, key), bisect_left(borders, key + "\U0010ffff") + 1)) for key in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "ranges"])

    kind = "struct<path: string, rule: string, verdict: string>"
    dealt = map_batches(hosts, deal, "key string, host string, ranges array<int>").select(
        F.explode("ranges").alias("range"), "key", F.lit(None).cast(kind).alias("rule"), "host")
    dealt = dealt.union(map_batches(rules, deal, f"key string, rule {kind}, ranges array<int>").select(
        F.explode("ranges").alias("range"), "key", "rule", F.lit(None).cast("string").alias("host")))
    ruled = map_batches(
        dealt.repartition("range").sortWithinPartitions("range", "key", F.col("rule").isNull()), _sweep,
        f"host string, rules array<{kind}>")

    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
    best = F.array_min(F.transform(fitting, lambda r: F.struct(
        (-F.length(r["rule"])).alias("size"), r["verdict"].alias("verdict"), r["rule"].alias("rule"))))
    return pages.join(ruled, "host", "left").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages, judged by the crawl's rules."""
    return judge_urls(read_table(spark, root, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
