import random

from floodlens.llm.language import fit_language_model, identify, keep_identified

# Made-up words in the spelling habits of four languages.
SYLLABLES = {"en": ["th", "ing", "er", "wh", "ly", "ou"], "de": ["sch", "ung", "ein", "ü", "keit", "pf"],
             "fr": ["eau", "é", "que", "ou", "ment", "ç"], "es": ["ción", "ñ", "ue", "rr", "os", "í"]}


def text(lang, rng, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(text(lang, rng), lang, 0.5) for lang in SYLLABLES for _ in range(60)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "en", 0.0), ("x", None, 0.0)], "text string, lang string, score double"))
    assert model.families.classes == ["germanic", "romance"] and model.within["romance"].classes == ["es", "fr"]
    new = [(i, text(lang, rng), lang, 9.0) for i, lang in enumerate(list(SYLLABLES) * 25)]
    odd = [(900, None, None, 0.0), (901, "", None, 0.0), (902, "12 ?! 3", None, 0.0), (None, text("de", rng, 20000), "de", 0.0)]
    docs = spark.createDataFrame(new + odd, "doc_id long, text string, lang string, score double")
    found = identify(docs, model, ["doc_id", "lang", "score"]).select("row.doc_id", "row.lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 98
    assert {(r.lang_pred, r.score) for r in found if r.doc_id and r.doc_id >= 900} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in found)
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 101


def test_one_or_no_language(spark):
    docs = spark.createDataFrame([("some text", None), ("more", None)], "text string, lang string")
    assert fit_language_model(docs) is None
    assert {r.lang_pred for r in identify(docs, None, ["lang"]).collect()} == {"und"}
    only = fit_language_model(spark.createDataFrame([("some text", "xx")], "text string, lang string"))
    assert {(r.lang_pred, r.score) for r in identify(docs, only, ["lang"]).collect()} == {("xx", 1.0)}
    assert identify(docs.limit(0), only, ["lang"]).count() == 0


def test_lettered_texts_stay_without_labels(spark):
    rows = [(1, "some text", None), (2, "Где", None), (3, "12 ?! 3", None), (4, "", None), (5, None, None), (6, "1\nä", None)]
    kept = keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"] and {r.doc_id for r in kept.collect()} == {1, 2, 6}
