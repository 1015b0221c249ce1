import os
import random
from pathlib import Path

import pytest

from floodlens.llm.token_counts import CountTree, apply_edit, count_edited, counter


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def test_counts_after_edits_equal_a_full_count(ranks):
    known, rng = counter(ranks), random.Random(4)
    pieces = [" ", "  ", "\n", "a", "word", "don't", "'s", "12", "é", "...", "\t", "Ünï", "漢字", " x"]

    def say(n):
        return "".join(rng.choice(pieces) for _ in range(n))

    for size in [0, 1, 5, 300, 900] * 12:
        text = say(size)
        tree = CountTree(*known.leaves(text))
        assert tree.tokens == len(known.encoding.encode_ordinary(text))
        for _ in range(8):
            start, length, new = rng.randint(0, len(text) + 2), rng.choice([0, 1, 3, 200]), say(rng.choice([0, 1, 2, 150]))
            want = text[:start] + new + text[start + length:]
            text, tree, _ = apply_edit(text, tree, start, length, new, known)
            assert text == want
            assert tree.tokens == len(known.encoding.encode_ordinary(text))
            assert tree.leaves()[:, 0].sum() == len(text)


def test_only_text_around_edits_is_encoded(ranks, spark):
    long = "some plain words here " * 20000
    rows = [(1, long, [(50000, 3, "new")]), (1, long, None), (None, None, [(5, 1, "one two")]), (3, "", []), (4, "x", [None, (0, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,text:string>>")
    found = count_edited(docs, ranks, ["doc_id", "text", "edits"])
    first, same, none, empty, x = sorted(found.collect(), key=lambda r: (-r.n_tokens, -r.n_encoded))[:2] + [
        r for i in (None, 3, 4) for r in found.collect() if r.row.doc_id == i]
    assert first.n_encoded < 2000 and same.n_encoded == 0 and same.n_tokens == same.n_tokens_edited
    assert (none.n_tokens, none.n_tokens_edited) == (0, 2) and (empty.n_tokens_edited, x.n_tokens_edited) == (0, 1)
    again = count_edited(found.select("row.*", "leaf_chars", "leaf_tokens").where("edits is null"), ranks, ["doc_id"])
    assert again.first().n_tokens == same.n_tokens
    assert count_edited(docs.limit(0), ranks, ["doc_id"]).count() == 0
