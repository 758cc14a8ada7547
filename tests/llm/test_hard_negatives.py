"""Hard negatives against all pairs, on vectors made up for the test."""

import math
import random

from blotter.llm import hard_negatives
from blotter.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows, anchors):
    codes = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors & set(codes):
        scored = sorted((-sum(x * y for x, y in zip(codes[a][1], v)), i, label == codes[a][0])
                        for i, (label, v) in codes.items() if i != a and len(v) == len(codes[a][1]))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            window = [(n, i) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p][:10]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(window, 1)}
    return out


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    rows = []
    for i in range(600):  # few different components make many ties
        label = 0 if i % 3 == 0 else rng.randrange(1, 5)
        rows.append((i, [rng.choice((-0.5, 0.0, 0.25, 0.5, 1.0)) for _ in range(6)], label, "x"))
    rows += [(600, None, 1, "x"), (605, [], 1, "x"), (610, [1.0, None] * 3, 1, "x"), (615, [float("nan")] * 6, 2, "x"),
             (620, [0.5] * 6, None, "x"), (625, [1.0, 2.0], 1, "x"), (630, [1.0, 1.0], 1, "x"), (635, [1.0, 0.5], 2, "x"),
             (640, [-1.0] * 6, 7, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    anchors = docs.where("vec_id % 5 = 0")
    want = _expected(rows, {r[0] for r in rows if r[0] % 5 == 0})
    for held in (hard_negatives.ANCHORS, 30):  # one block of anchors, and several
        monkeypatch.setattr(hard_negatives, "ANCHORS", held)
        found = [tuple(r) for r in mine_hard_negatives(docs.union(docs.limit(7)), anchors).collect()]
        assert len(found) == len(set(found)) and set(found) == want
    huge = spark.createDataFrame([(i, [s * 3e38, -3e38, 1.0], i % 2, "x") for i, s in enumerate((1, -1, 1, 1))], SCHEMA)
    assert mine_hard_negatives(huge, huge).count() >= 0
    assert mine_hard_negatives(docs.limit(0), anchors).count() == 0
    assert mine_hard_negatives(docs, anchors.limit(0)).count() == 0


def test_large_components_keep_exact_scores():
    a = hard_negatives.np.array([[2 ** 30 + 1, 3]])
    b = hard_negatives.np.array([[2 ** 30 + 3, 5], [1, 1]])
    assert hard_negatives.products(a, b).tolist() == [[(2 ** 30 + 1) * (2 ** 30 + 3) + 15, 2 ** 30 + 4]]
