import random

import pytest
from xxhash import xxh64_intdigest

from floodlens.llm.components import connected_components
from floodlens.llm.simhash import close_pairs, near_duplicate_groups, one_per_group, signed

DOCS = "doc_id long, text string, score double"


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)) for _ in range(8)]
    texts = [None, "", " \n", "One", "one", "ONE two", *base]
    for text in base:
        for _ in range(6):
            words = text.split(" ")
            words[rng.randrange(60)] = "z"
            texts.append(" ".join(words))
    texts.append("É a\x0bb " * 4000)
    rows = [(i * 7 % 101 + 1, t, 0.5) for i, t in enumerate(texts)]
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    want = slow_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    least = {r: min(d for d in want if want[d] == r) for r in want.values()}
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {
        d: (prints[d], least[want[d]]) for d in prints}
    kept = one_per_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


@pytest.mark.parametrize("bits", [7, 20])
def test_close_pairs_join_crowded_fingerprints(spark, bits):
    """Many fingerprints that differ in a few bits fill whole buckets."""
    rng = random.Random(bits)
    prints = {0, *(rng.getrandbits(bits) << 9 for _ in range(90)), *(rng.getrandbits(64) for _ in range(90))}
    pairs = close_pairs(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"))
    assert all((r.a ^ r.b).bit_count() <= 2 for r in pairs.collect())
    found = {r.node % 2**64: r.component for r in connected_components(pairs).collect()}
    want = slow_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    assert {(found.get(a, a) == found.get(b, b)) == (want[a] == want[b]) for a in prints for b in prints} == {True}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, 1000 + i) for i in range(40)] + [(7000, 7000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for node, component in found:
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(51)), list(range(1000, 1040))]


def test_odd_rows(spark):
    rows = [(None, "a b c d", None), (None, "a b c d", None), (3, None, 1.0), (3, None, 1.0), (None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(near_duplicate_groups(docs).select("component_id").collect(), key=str) == [(3,)] * 3 + [(None,)] * 2
    assert sorted(map(tuple, one_per_group(docs).collect()), key=str) == [(3, None, 1.0), (None, "a b c d", None)]
    assert near_duplicate_groups(docs.limit(0)).count() == one_per_group(docs.limit(0)).count() == 0
