import random

import numpy as np

from floodlens.llm.toxicity import fit_ordinal, fit_severity, score_severity

# Made-up insults, one of them with endings.
BAD = ["grumbit", "vexling", "snorkast", "snorkasten", "snorkastiva"]


def text(rng, bad):
    words = ["w" + str(rng.randint(0, 400)) for _ in range(rng.randint(20, 90))]
    for _ in range(bad):
        words.insert(rng.randrange(len(words)), rng.choice(BAD))
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(text(rng, rng.choice([1, 3, 9]) * (i % 3 == 0)), int(i % 3 == 0)) for i in range(900)]
    model = fit_severity(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    assert (np.diff(model.thresholds) >= 0).all() and len(model.thresholds) == 3
    new = [(i, text(rng, bad), bad) for i, bad in enumerate([0, 0, 1, 9] * 50)] + [(900, None, 0), (900, "", 0), (None, "w1 " * 50000, 0)]
    docs = spark.createDataFrame(new + [(901, "so SNORKASTUM!", 1)], "doc_id long, text string, severity int")
    found = score_severity(docs, model, ["doc_id", "severity"]).select("row.doc_id", "row.severity", "severity").collect()
    assert all((r[2] >= 0.5) == (r[1] > 0) for r in found)
    assert np.mean([r[2] for r in found if r[1] == 9]) > np.mean([r[2] for r in found if r[1] == 1]) + 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([("a", None)], "text string, toxic int")
    assert fit_severity(docs) is None
    assert score_severity(docs, None, ["toxic"]).first().severity is None
    only = fit_severity(spark.createDataFrame([("a b", 0), ("b c", 0)], "text string, toxic int"))
    assert score_severity(docs, only, ["toxic"]).first().severity < 0.5
    assert score_severity(docs.limit(0), only, ["toxic"]).count() == 0


def test_ordinal_weights_follow_the_grades():
    rng = np.random.default_rng(2)
    x = (rng.random((2000, 5)) < 0.4).astype(np.float32)
    grades = np.digitize(x @ [3, 1.5, 0, 0, -1] + rng.logistic(size=2000) * 0.3, [1, 3])
    weights, thresholds = fit_ordinal(x, grades)
    assert weights[0] > weights[1] > 0.5 and weights[4] < -0.3 and abs(weights[2:4]).max() < 0.3 and thresholds[0] < thresholds[1]
