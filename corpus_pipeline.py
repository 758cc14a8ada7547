"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, secrets are
masked, and the rest is packed into sequences of tokens. Every stage works on
all that the one before it kept, and its result is written before the next one
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import ngram_join, packing, secret_scan, toxicity
from blotter.llm.tables import read_table, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the labelled examples in ``root`` don't mark as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels").where(~toxicity.held_out()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 75 percent of its five-word shingles."""
    return ngram_join.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with every secret replaced by a mask, and lengths to match."""
    changed = F.col("text").contains(secret_scan.MASK)
    return secret_scan.mask_secrets(docs).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.pack_documents(docs, packing.read_tokenizer(None, "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram join", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
