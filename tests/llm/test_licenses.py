"""License scans against a word-by-word search, on texts made up for the test."""

import random
import re

from blotter.llm.licenses import MAIN_NAMES, NOTICES, license_places, scan_corpus


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _expected(text):
    words = _words(text)
    places = [(i, label) for label, name in MAIN_NAMES for i in range(len(words))
              if words[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_names_equal_a_word_by_word_search(spark, tmp_path):
    rng = random.Random(8)
    parts = ["MIT", "license", "License.", "apache", "general", "public", "GENERAL-PUBLIC license", "été", "LİCENSE", "\n", "x_y", "2.0"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "license", "--", "mit license", "MIT\x00License", "mit license " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, template string")
    docs.union(docs.limit(5)).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:6] for r in scan_corpus(spark, str(tmp_path)).collect()}
    assert found == {i: _expected(t) for i, t in enumerate(texts)}
    assert license_places(docs.limit(0)).count() == 0


def test_notices_are_found_despite_small_changes(spark):
    filler = "some other words of the software under the terms of this and that ".split()
    label, notice = NOTICES[0]
    words = notice.split()
    changed = words[:6] + ["new"] + words[6:15] + words[16:]
    texts = {1: [*filler, *words, *filler], 2: [*filler * 3, *changed], 3: filler * 20, 4: words[:12], 5: words[::-1],
             6: [*words, *filler, *changed]}
    docs = spark.createDataFrame([(i, " ".join(t).title()) for i, t in texts.items()], "doc_id long, text string")
    places = license_places(docs).where("label IS NOT NULL").collect()
    found = sorted((r.doc_id, r.label, r.start, r.end) for r in places)
    n, f = len(words), len(filler)
    assert found == [(1, label, f, f + n), (2, label, 3 * f, 3 * f + n), (6, label, 0, n), (6, label, n + f, n + f + n)]
    assert all(r.share == 1 for r in places if r.doc_id == 1) and all(0.75 <= r.share <= 1 for r in places)
