"""The corpus pipeline on a small corpus with a toxic text, near copies and a secret added for the test."""

import corpus_pipeline
from pyspark.sql import functions as F

from blotter.llm.secret_scan import MASK
from blotter.llm.tables import read_table


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, medium, tmp_path):
    docs, labels = read_table(spark, medium, "documents"), read_table(spark, medium, "labels")
    text = " ".join(f"word{i * i % 997}" for i in range(200))
    added = {10 ** 6: text, 10 ** 6 + 1: text + " more", 10 ** 6 + 2: "The report was filed on Monday and nobody read it. password = hunter2hunter2",
             10 ** 6 + 3: None, 10 ** 6 + 4: ""}
    rows = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in added.items()], docs.schema)
    docs.unionByName(rows).withColumn("spans", F.lit("kept")).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    root, kept = str(tmp_path), read_table(spark, str(tmp_path), "documents")
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.staged(stage(spark, kept, root), name.replace(" ", "-"))
        assert kept.columns == before.columns and {r.spans for r in kept.select("spans").distinct().collect()} == {"kept"}
        gone = {r.doc_id for r in before.select("doc_id").subtract(kept.select("doc_id")).collect()}
        if name == "toxicity":
            assert len(gone & toxic) >= len(toxic) / 2 and len(gone - toxic) <= 0.1 * before.count()
        elif name == "n-gram join":
            assert 10 ** 6 + 1 in gone and 10 ** 6 not in gone
        else:
            assert not gone
    masked = kept.where(f"doc_id = {10 ** 6 + 2}").first()
    assert MASK in masked.text and "hunter2" not in masked.text and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, root)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert sizes <= 2048 and packed.select("doc_id").distinct().count() == kept.count()
