import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from floodlens.llm import decontamination
from floodlens.llm.decontamination import drop_contaminated, find_benchmark_text, without_spans

DOCS = "doc_id long, text string, n_hit string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def slow_search(text, items, size=10):
    own, hit, found = words(text), set(), []
    for name, item in items:
        w = words(item)
        grams = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
        places = [(i, len(g)) for g in grams for i in range(len(own)) if tuple(own[i:i + len(g)]) == g]
        hit |= {i + k for i, n in places for k in range(n)}
        found += [str(name)] if places else []
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(3)

    def say(n):
        return [rng.choice(["a", "b", "cc", "Dd", "élan", "x1"]) for _ in range(n)]

    items = [(i, " ".join(say(n))) for i, n in enumerate([12, 30, 10, 4, 25, 0])] + [(9, None), (12, "only here now")]
    items.append((30, items[1][1]))
    texts = [None, "", "?!", "only HERE, now", "unknown words alone here", items[1][1], "x " + items[0][1] + ". y"]
    for _ in range(40):
        part = items[rng.randrange(5)][1].split()
        texts.append(rng.choice(["; ", " ", "\n"]).join(say(rng.randrange(30)) + part[rng.randrange(3):] + say(5)))
    texts.append(" ".join(say(3000)))
    return items, list(enumerate(texts))


def test_hits_equal_brute_force(spark, case):
    items, texts = case
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: slow_search(t, items) for i, t in texts}
    for block_bytes in (1 << 20, 60):
        got = find_benchmark_text(docs, benchmark, ["doc_id", "text", "n_hit"], block_bytes=block_bytes)
        rows = got.select("row.doc_id", "n_words", "n_hit", "items").collect()
        assert {r[0]: (r[1], r[2], r[3]) for r in rows} == want
        cut = got.select("row.text", "spans", "n_words", "n_hit").withColumn("rest", without_spans("text", "spans"))
        assert all(len(words(r.rest)) == r.n_words - r.n_hit for r in cut.collect() if r.rest is not None)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == ["doc_id", "text", "n_hit"]
    assert sorted(r.doc_id for r in clean.collect()) == [i for i in want if not want[i][1]]


def test_long_phrases_and_copies(spark):
    item = " ".join(f"w{i % 7}" for i in range(40))
    docs = spark.createDataFrame([(1, item, None), (1, item, None), (None, "w0 " * 5000, None)], DOCS)
    found = find_benchmark_text(docs, spark.createDataFrame([("k", item)], "item_id string, text string"), ["doc_id"])
    assert sorted(found.select("n_hit").collect()) == [(0,), (40,), (40,)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, none, ["doc_id"]).select("n_words", "n_hit").collect() == [(2, 0)]
    assert find_benchmark_text(docs.limit(0), none, ["doc_id"]).count() == 0


def test_job_digests(spark, tmp_path, case):
    items, texts = case
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for r in decontamination.benchmark_overlap(spark, str(tmp_path)).where(F.col("doc_id") < 20).collect():
        n_words, n_hit, found = slow_search(texts[r.doc_id][1], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(found), digest, n_hit > 0)
