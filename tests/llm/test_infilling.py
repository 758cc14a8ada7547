"""Fill-in-the-middle texts against a unit-by-unit version, on rows made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from blotter.llm.infilling import fill_in_middle, restored


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if doc_id is None or not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    return len(units), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_the_unit_by_unit_version_and_give_back_the_text(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abZ é\n<>PSM日𝄞1") for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "x", "<P", "a<M>b", " ", "word " * 200_000, "y" * 1_000_000]
    rows = list(enumerate(texts)) + [(None, "some words"), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    by_id = dict(rows)
    for r in made:
        assert tuple(r)[1:6] == _expected(r.doc_id, by_id[r.doc_id]), r.doc_id
        assert r.back == (by_id[r.doc_id] or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
