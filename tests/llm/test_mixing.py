from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from floodlens.llm.mixing import mix_sources, rake


def test_raking_meets_all_margins():
    rng = np.random.default_rng(1)
    a, b = np.divmod(np.arange(12), 4)
    fitted = rake(rng.random(12) + 0.1, [a, b], [np.array([0.2, 0.3, 0.5]), np.array([0.4, 0.3, 0.2, 0.1])])
    assert np.allclose(np.bincount(a, fitted), [0.2, 0.3, 0.5]) and np.allclose(np.bincount(b, fitted), [0.4, 0.3, 0.2, 0.1])


def test_drawn_tokens_meet_the_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("one two three "), F.when(F.col("id") % 5 == 0, "copyright").otherwise("plain")).alias("text"),
        F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"), F.when(F.col("id") % 2 == 0, "en").alias("lang"),
        F.lit("clash").alias("topic"), F.lit(1).alias("tokens"))
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.5, "none": 0.5}, "topic": {"legal": 0.2, "general": 0.8}}
    drawn = mix_sources(docs, targets, share=0.4)
    rows = drawn.select("row.source", "row.lang", "topic", "row.doc_id").collect()
    assert abs(len(rows) - 2400) < 200
    for name, want in targets.items():
        share = Counter("none" if r[name] is None else r[name] for r in rows)
        assert all(abs(share[k] / len(rows) - v) < 0.04 for k, v in want.items())
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in mix_sources(docs.repartition(3), targets, share=0.4).select("row.doc_id").collect())
    assert drawn.select("row.*").columns == docs.columns


def test_odd_rows(spark):
    rows = [(None, "a b", None, None), (1, None, "s", "en"), (1, "", "s", "en"), (2, "w " * 50000, "t", "en"), (2, "w " * 50000, "t", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert mix_sources(docs, share=1.0).count() == 3
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("doc_id = 1")).count() == 0
