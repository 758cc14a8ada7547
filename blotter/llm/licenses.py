"""Licenses named or quoted in texts, found by diagonal voting.

Texts and license templates are both read as words. Every pair of neighbouring
words in a text is looked up among the templates' pairs; a pair found at word i of
the text and j of a template votes for the diagonal i - j, the place where the
template would start. A quotation gathers many votes on one diagonal, or on a few
neighbouring ones where words were added or left out, while chance hits scatter.
Neighbouring diagonals are merged and kept if they hold enough of the template.

A name such as "MIT License" is a template that must be there in full, word for
word. All of it is column expressions and joins; the templates are a fixed list,
so Spark can broadcast them, and only the votes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import read_table

# Names that must stand word for word, with their labels.
MAIN_NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
MORE_NAMES = [
    ("bsd", "bsd license"),
    ("cc-by", "cc by 4 0"),
    ("cc-by-nc", "cc by nc 4 0"),
    ("cc-by-sa", "cc by sa 4 0"),
    ("lgpl", "lesser general public license"),
    ("mpl", "mozilla public license"),
]
# What license notices say, with their labels. At most 65 words each, as a
# template's votes are the bits of one long.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the software"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
]
# A notice counts if this share of its word pairs is there, on diagonals no
# further apart than this; a diagonal needs at least this share to take part.
SHARE, DRIFT, LEAST = 0.75, 4, 0.15

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def pairs_of(words: str) -> Column:
    """A hash for each pair of neighbouring words."""
    return F.transform(F.expr(f"slice({words}, 1, greatest(size({words}) - 1, 0))"),
                       lambda word, i: F.xxhash64(word, F.get(F.col(words), i + 1)))


def template_pairs(spark: SparkSession, names=(*MAIN_NAMES, *MORE_NAMES), notices=tuple(NOTICES)) -> DataFrame:
    """One row per word pair of each template, with the pair's place ``at`` in it."""
    rows = [(i, label, text, i < len(names)) for i, (label, text) in enumerate([*names, *notices])]
    if odd := [text for _, _, text, _ in rows if not 2 <= len(text.split()) <= 65]:
        raise ValueError(f"templates need 2 to 65 words: {odd}")
    return (spark.createDataFrame(rows, "template int, label string, text string, exact boolean")
            .withColumn("words", words_of(F.col("text"))).withColumn("pairs", pairs_of("words"))
            .select("template", "label", F.when(F.col("exact"), F.col("text")).alias("name"), F.size("pairs").alias("n_pairs"),
                    F.posexplode("pairs").alias("at", "pair")))


def license_places(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Every place where a text names or quotes a license.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row per
    place: ``label``, ``name`` (null for a notice), ``start`` and ``end`` in words
    from 0, and ``share`` of the template found; for each document, one more row
    with its ``n_words`` and nulls. Null counts as an empty text. Rows that share
    an id count as one document, and equal ones as one row; so do rows without id.
    """
    templates = template_pairs(docs.sparkSession) if templates is None else templates
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # A null pair comes first and matches nothing, so that every document keeps a row.
    pairs = words.select("doc_id", F.size("words").alias("n_words"),
                         F.posexplode(F.concat(F.array(F.lit(None).cast("long")), pairs_of("words"))).alias("place", "pair"))
    hits = (pairs.join(F.broadcast(templates), "pair", "left").where("template IS NOT NULL OR place = 0")
            .withColumn("place", F.col("place") - 1))
    template = ["doc_id", "template", "label", "name", "n_pairs"]
    merged = [F.bit_or("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"), F.max("n_words").alias("n_words")]
    share = F.bit_count("votes") / F.col("n_pairs")
    diagonals = (hits.withColumns({"diagonal": F.col("place") - F.col("at"), "votes": F.expr("shiftleft(1L, at)"),
                                   "start": F.col("place"), "end": F.col("place") + 2})
                 .groupBy(*template, "diagonal").agg(*merged)
                 .where(F.col("template").isNull() | (share >= F.when(F.col("name").isNotNull(), 1).otherwise(LEAST))))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("name").isNotNull() | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    return (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("place", F.sum("apart").over(along))
            .groupBy(*template, "place").agg(*merged)
            .where(F.col("template").isNull() | (share >= SHARE))
            .select("doc_id", "n_words", "label", "name", F.when(F.col("template").isNotNull(), F.col("start")).alias("start"),
                    F.when(F.col("template").isNotNull(), F.col("end")).alias("end"), share.alias("share")))


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Licenses of each document: how often and where the main names stand, and all labels."""
    def labels(of: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(of)), ",")

    main = F.col("name").isin([name for _, name in MAIN_NAMES])
    return license_places(read_table(spark, root, "documents")).groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(main).alias("n_base"),
        F.min(F.when(main, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(main, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(main, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
