import random
import re

from floodlens.llm.quality_rules import STATISTICS, base_failed, fit_rules, text_statistics, verdict, with_statistics


def slow_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(again)


def test_statistics_equal_brute_force():
    rng = random.Random(6)
    texts = [None, "", " \n\n ", "a", "a\x1cb\x85c\xa0d", "x y z x y z", "é|é é|é\né|é é|é\n"]
    texts += ["".join(rng.choice(["a", "b ", " ", "\n", "# ", "ß", "c\n"]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for text in texts:
        assert text_statistics(text and text.encode())[:5] == slow_statistics(text)


def test_learned_rules_separate_held_out_texts(spark):
    rng = random.Random(2)

    def text(i):
        words = ["w" + str(rng.randint(0, 999)) for _ in range(80)]
        return " ".join(w + "###" if i % 4 == 0 else w.upper() if i % 4 == 1 else w for w in words)

    rows = [(i, text(i), int(i % 4 > 1), 5) for i in range(600)]
    fields = "doc_id long, text string, quality int, n_words int"
    rules = fit_rules(spark.createDataFrame([*rows[:400], (None, None, 1, 1), (None, "x", None, 1)], fields))
    assert 1 <= len(rules) <= 3
    docs = spark.createDataFrame(rows[400:] + [(900, None, None, 1), (900, None, None, 1)], fields)
    found = with_statistics(docs, docs.columns).select("row.quality", verdict(rules).alias("kept"), base_failed().alias("failed")).collect()
    assert all(r.kept == bool(r.quality) and not r.failed for r in found if r.quality is not None)
    assert sum(r.failed for r in found) == 2


def test_without_labels_nothing_is_ruled_out(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, quality int")
    assert fit_rules(docs) == []
    assert with_statistics(docs, ["doc_id"]).select(verdict([])).first()[0] is True
    assert with_statistics(docs.limit(0), ["doc_id"]).select(*STATISTICS).count() == 0
