import random

from floodlens.llm.license_texts import TEMPLATES
from floodlens.llm.licenses import SuffixAutomaton, find_licenses


def test_matching_statistics_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        known = [[rng.randrange(4) for _ in range(rng.randint(0, 9))] for _ in range(rng.randint(1, 5))]
        text = [rng.randrange(5) for _ in range(40)]
        automaton = SuffixAutomaton(known)
        for end, (state, length) in enumerate(automaton.statistics(text), 1):
            places = {n: {(i, j + n) for i, s in enumerate(known) for j in range(len(s) - n + 1) if s[j:j + n] == text[end - n:end]}
                      for n in range(end + 1)}
            assert length == max(n for n in places if places[n] or not n)
            assert not length or set(automaton.ends[state]) == places[length]


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    phrases = {"a b": "x", "b": "y", "a b a": "z", "c a b": "x"}
    rows = [(i, " ".join(rng.choice(["a", "B", "c", "other"]) for _ in range(rng.randint(0, 30)))) for i in range(200)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], phrases, [("t", "c c a b a b")])
    for r in found.collect():
        words = rows[r.row.doc_id][1].lower().split()
        want = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert sorted((p.start, p.label) for p in r.phrases) == sorted(want) and r.n_words == len(words)
        assert (r.score == 1) >= bool(want)


def test_edited_licenses_are_spans_and_odd_rows_have_none(spark):
    mit = next(text for label, text in TEMPLATES if label == "mit" and len(text) > 500)
    # Made-up text around a licence with a name in it and a sentence left out.
    edited = mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "Example Company").replace("The above copyright notice and this permission notice ", "")
    half = mit[:len(mit) // 2]
    texts = {1: f"Été \n {edited}\n more words", 2: half, 3: None, 4: "", 5: "... !", 6: "word " * 50000 + mit, 7: mit + " and " + mit, 8: "the software is here"}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()] + [(None, half, None)], "doc_id long, text string, spans string")
    found = {r.row.doc_id: r for r in find_licenses(docs.union(docs.where("doc_id = 1")), ["doc_id", "spans"]).collect()}
    span = found[1].spans[0]
    part = texts[1].encode()[span.start:span.end].decode()
    assert span.label == "mit" and part.startswith("Permission is hereby") and part.endswith("DEALINGS IN THE SOFTWARE")
    assert 0.8 < span.coverage < 1 == found[6].spans[0].coverage
    assert 0.4 < found[2].score < 0.6 and found[2].spans == [] == found[None].spans
    assert [s.coverage for s in found[7].spans] == [1, 1]
    assert all((found[i].score, found[i].spans, found[i].phrases) == (0, [], []) for i in (3, 4, 5))
    assert found[6].n_words == 50000 + len(mit.replace("/", " ").split()) and found[8].spans == []
    assert find_licenses(docs.limit(0), ["doc_id"]).count() == 0
