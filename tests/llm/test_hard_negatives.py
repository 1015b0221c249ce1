import random

from pyspark.sql import functions as F

from floodlens.llm import hard_negatives
from floodlens.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, is_anchor, positives=5, negatives=10, window=(30, 90)):
    whole = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(v is not None and abs(v) < float("inf") for v in vector):
            row = (label, [int(v * 256 // 1) for v in vector])
            whole[i] = min(whole.get(i, row), row)
    found = []
    for a, (label, vector) in whole.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in whole.items() if i != a)
            for score, p, _ in [s for s in scored if s[2]][:positives]:
                fits = [s for s in scored if not s[2] and window[0] * -score <= -100 * s[0] <= window[1] * -score][:negatives]
                found += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(found)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for i in range(700):
        centre = i % 6
        # Made-up clusters, with ties, short vectors and rows that can't take part.
        rows.append((i, rng.choice([centre % 3, rng.randrange(3)]), [rng.gauss(k % 6 == centre, 0.2) for k in range(rng.choice([20, 20, 20, 7]))]))
    rows += [(i, 1, rows[5][2]) for i in range(700, 730)] + [(i, 2, [0.0] * 20) for i in range(730, 740)] + rows[:20]
    rows += [(3, 0, rows[9][2]), (None, 1, [1.0]), (800, None, [1.0]), (801, 1, None), (802, 1, []), (803, 1, [1.0, None]),
             (804, 1, [float("nan")] * 20), (805, 1, [float("inf")] * 20), (810, 9, [1.0] * 20)]
    docs = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumns({"rank": F.lit("x"), "score": F.lit(1)})
    rows = [(r.vec_id, r.label, r.embedding) for r in docs.collect()]
    for block_rows, anchor_rows in ((1 << 15, 1 << 12), (150, 20)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
        found = mine_hard_negatives(docs, F.col("vec_id") % 10 == 0)
        want = brute_force(rows, lambda i: i % 10 == 0)
        assert sorted(map(tuple, found.collect())) == want and len(want) > 1000
    assert mine_hard_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(docs, F.lit(None).cast("boolean")).count() == 0
