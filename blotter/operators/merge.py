"""Merges (upserts) of resubmitted rows.

A resubmitted incident carries the same incident_id with a later
submission_date. Merging keeps, per key, the row with the latest ordering
value over stored and incoming rows, whole. Rows tied on it are compared column
by column, so the result depends on neither row order nor how often a batch is
merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the latest ``order`` value, a null being
    older than any other. Among rows tied on it the greatest wins, comparing the
    other columns in table order with nulls lowest and text by code point.

    The winner is one aggregate, combined in every task before the shuffle, so a
    key with very many rows is never sorted or joined.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_best"))
    return best.select(*[F.col(c) if c == key else F.col("_best")[c].alias(c) for c in df.columns])


def merge_latest(stored: DataFrame, incoming: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the latest of stored and incoming rows. Merging the same
    batch again returns the same rows."""
    return latest_rows(stored.unionByName(incoming), key, order)
