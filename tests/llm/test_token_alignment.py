import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from floodlens.llm.token_alignment import align_tokens, byte_letters, link_counts, score_links


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def brute_force(texts, definition, model):
    """Groups, links and overlaps of each text, token by token."""
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    letters, found = byte_letters(), []
    for text in texts:
        spelled = []
        for ids, of in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(map(letters.get, a.id_to_token(i)))),
                        (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())):
            spans, at = [], 0
            for i in ids:
                spans.append((at, at + len(of(i)), i))
                at = spans[-1][1]
            spelled.append((spans, b"".join(map(of, ids))))
        (left, x), (right, y) = spelled
        if not text or x != (" " + text).encode() or y != x:
            found.append(("", Counter(), 0, 0, 0))
            continue
        links = Counter((i, k) for _, e, i in left for _, f, k in right if e == f)
        overlap = sum(s < f and t < e for s, e, _ in left for t, f, _ in right)
        groups, start = [], 0
        for cut in sorted({e for _, e, _ in left} & {f for _, f, _ in right}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < cut) for side in (left, right)))
            start = cut
        found.append((";".join(groups), links, overlap, len(left), len(right)))
    return found


def test_alignment_equals_brute_force(spark, files):
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\n ", "\t", " the", " Word", "don't", "12345", "é", "漢字", "...", "　", "<|endoftext|>", "<s>", "\r\n", "xylophone", "\x00", "🙂", " a b", "\u0085"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += ["plain words of a sentence"] * 5 + [None, "", " ", "▁ a sign of its own", "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "none")], "doc_id long, text string")
    aligned = align_tokens(docs, *files, ["doc_id"]).checkpoint()
    want = brute_force(texts + ["none"], *files)
    total = sum((w[1] for w in want), Counter())
    assert {(r.a, r.b): r.n for r in link_counts(aligned).collect()} == total
    best = {}
    for (a, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    rows = score_links(aligned, link_counts(aligned)).collect()
    assert len(rows) == len(want)
    for r in rows:
        groups, links, overlap, n_a, n_b = want[-1 if r.row.doc_id is None else r.row.doc_id]
        assert r.groups == groups and r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_a, r.n_b, r.n_overlaps, r.n_links) == (n_a, n_b, overlap, sum(links.values()))
        assert r.n_best == sum(n for (a, b), n in links.items() if total[a, b] == best[b])
        assert r.count_sum == sum(n * total[pair] for pair, n in links.items())


def test_long_texts_and_empty_tables(spark, files):
    texts = [" " * 200000 + "x", "some words " * 100000, "a" * 100000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    rows = {r.row.doc_id: r for r in align_tokens(docs, *files, ["doc_id", "links"]).collect()}
    expected = [Tokenizer.from_str(files[0]).encode(" " + t).ids for t in texts]
    assert [rows[i].n_a for i in range(3)] == [*map(len, expected)] and all(r.row.links == "x" for r in rows.values())
    first = [int(i) for group in rows[1].groups.split(";") for i in group.split("|")[0].split(",")]
    assert hashlib.sha256(bytes(str(first), "ascii")).digest() == hashlib.sha256(bytes(str(expected[1]), "ascii")).digest()
    none = align_tokens(docs.limit(0), *files, ["doc_id"])
    assert score_links(none, link_counts(none)).count() == 0
