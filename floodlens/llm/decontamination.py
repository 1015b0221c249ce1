"""Benchmark decontamination with an FM-index per shard of training text.

Every block of documents becomes a shard. Its text is written as numbers of the
benchmark's words; words that no benchmark item has cannot lie in an occurrence,
so each stretch of them is one separator. The shard's FM-index is a suffix array
sampled at every few positions and a wavelet matrix over the last column of the
sorted rotations. Each benchmark phrase is searched backward through the
wavelet ranks, its occurrences are located through the sampled positions, and
their words are merged into spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.texts import ALPHANUMERIC, LOWER, annotate, raw_bytes, split_words, sums_by_text
from floodlens.sources.tables import read_table

PHRASE_WORDS = 10
SHARD_BYTES = 4 << 20
PHRASE_BLOCK_BYTES = 32 << 20
SAMPLE_EVERY = 8


class Phrases(NamedTuple):
    """The phrases of a block of benchmark items. `words` are sorted word keys;
    row i of `codes` is a phrase as 1-based places in `words`, aligned to the
    right, `length[i]` long, and in the items `items[first[i]:first[i + 1]]`."""

    words: np.ndarray
    codes: np.ndarray
    length: np.ndarray
    first: np.ndarray
    items: np.ndarray
    ids: list[str]


def words_of(texts: pa.Array):
    data, offsets = raw_bytes(texts)
    return split_words(LOWER[data], offsets, ALPHANUMERIC)


def phrases(ids: list[str], texts: list[str], size: int = PHRASE_WORDS) -> Phrases | None:
    """Every run of `size` words of the items; an item with fewer is one phrase.
    None if no item has a word."""
    found = words_of(pa.array(texts, pa.string()))
    words, codes = np.unique(found.key, return_inverse=True)
    rows, items = [], []
    for i in range(len(ids)):
        own = codes[found.bounds[i]:found.bounds[i + 1]] + 1
        if len(own):
            own = np.pad(own, (max(0, size - len(own)), 0))
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
            items.append(np.full(len(rows[-1]), i))
    if not rows:
        return None
    distinct, inverse = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([inverse.ravel(), np.concatenate(items)]), axis=1)
    first = np.searchsorted(pairs[0], np.arange(len(distinct) + 1))
    return Phrases(words, distinct, (distinct > 0).sum(1), first, pairs[1], ids)


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Each separator (0) ranks by its place,
    so comparisons end there."""
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps), text + gaps.sum()).astype(np.int64)
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:]
        key = rank * (rank.max() + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[1], (ordered[1:] != ordered[:-1]).astype(np.int64)])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)
        if fresh.all() or step >= len(rank):
            return order
        step *= 2


class FmIndex:
    """FM-index of a text of small numbers, where 0 separates stretches."""

    def __init__(self, text: np.ndarray, n_codes: int):
        places = sort_suffixes(text)
        last = text[places - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_codes))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        values = last
        for bit in reversed(range(max(1, int(n_codes - 1).bit_length()))):
            ones = (values >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, counts, len(ones) - int(counts[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])
        # A stretch's first place is always sampled: no walk crosses a separator.
        kept = (places % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled = np.where(kept, places, -1)
        self.last = last

    def rank(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often `code` stands in the last column above `row`."""
        start, row = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one = ((code >> bit) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that begin with each phrase: the phrases
        found, and their first and past-the-last rows."""
        found = np.arange(len(codes))
        low, high = np.zeros(len(codes), np.int64), np.full(len(codes), self.size, np.int64)
        for column in reversed(range(codes.shape[1])):
            code = codes[found, column]
            low, high = (np.where(code > 0, self.before[code] + self.rank(code, x), x) for x in (low, high))
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to a sampled one."""
        places, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            at = self.sampled[rows]
            places[open_[at >= 0]] = at[at >= 0] + steps
            open_, rows = open_[at < 0], rows[at < 0]
            code = self.last[rows]
            rows = self.before[code] + self.rank(code, rows)
            steps += 1
        return places


def occurrences(keys: np.ndarray, bounds: np.ndarray, known: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """All places (word numbers) where a phrase occurs in the texts, and which."""
    at = np.minimum(np.searchsorted(known.words, keys), len(known.words) - 1)
    codes = np.where(known.words[at] == keys, at + 1, 0)
    # Write the shard with a separator before each text and one for each stretch of unknown words.
    texts = bounds[1:-1]
    codes, word = np.insert(codes, texts, 0), np.insert(np.arange(len(codes)), texts, -1)
    keep = np.concatenate([codes[:1] > 0, (codes[1:] > 0) | (codes[:-1] > 0)]) if len(codes) else np.zeros(0, bool)
    codes, word = np.concatenate([[0], codes[keep], [0]]), np.concatenate([[-1], word[keep], [-1]])
    # Nor can a stretch shorter than every phrase hold an occurrence.
    gaps = np.flatnonzero(codes == 0)
    long_enough = np.repeat(np.diff(gaps) > known.length.min(), np.diff(gaps))
    codes, word = np.append(codes[:-1][long_enough], 0), np.append(word[:-1][long_enough], -1)
    if len(codes) == 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    index = FmIndex(codes, len(known.words) + 1)
    phrase, low, high = index.search(known.codes)
    count = high - low
    rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return word[index.locate(rows)], np.repeat(phrase, count)


def scan(texts: pa.Array, known: Phrases) -> list:
    """For each text: words, hit words, items found and merged byte spans."""
    data, offsets = raw_bytes(texts)
    words = split_words(LOWER[data], offsets, ALPHANUMERIC)
    start, phrase = occurrences(words.key, words.bounds, known)
    change = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + known.length[phrase], -1)
    hit = np.cumsum(change)[:-1] > 0
    document = np.searchsorted(words.bounds, start, "right") - 1
    times = known.first[phrase + 1] - known.first[phrase]
    places = np.repeat(known.first[phrase] - np.cumsum(times) + times, times) + np.arange(times.sum())
    pairs = np.unique(np.stack([np.repeat(document, times), known.items[places]]), axis=1)
    items = [[] for _ in range(len(texts))]
    for i, item in pairs.T:
        items[i].append(known.ids[item])
    spans = [[] for _ in range(len(texts))]
    for i in np.unique(document):
        a, b = words.bounds[i], words.bounds[i + 1]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
        spans[i] = [{"start": int(words.start[a + x] - offsets[i]), "end": int(words.end[a + y - 1] - offsets[i])}
                    for x, y in edge.reshape(-1, 2)]
    return [np.diff(words.bounds), sums_by_text(hit, words.bounds), pa.array(items, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def phrase_blocks(benchmark: DataFrame, size: int, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, each small enough to broadcast."""
    ids, texts, held = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        ids.append(item or "")
        texts.append(text)
        held += len(text.encode())
        if held >= block_bytes:
            yield phrases(ids, texts, size)
            ids, texts, held = [], [], 0
    if ids:
        yield phrases(ids, texts, size)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str], size: int = PHRASE_WORDS,
                        block_bytes: int = PHRASE_BLOCK_BYTES) -> DataFrame:
    """Search every run of `size` benchmark words in every whole document.

    Returns one row per document: `row` (the columns in `keep`), `n_words`,
    `n_hit` (words inside any occurrence), `items` (sorted ids of the items with
    occurrences) and `spans` (byte ranges to remove, merged, in order). A null or
    wordless text has no hits; items without words match nothing; an item_id that
    is null counts as the empty string. Documents are never shuffled. A benchmark
    larger than `block_bytes` is searched in several blocks.
    """
    fields = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    known = [block for block in phrase_blocks(benchmark, size, block_bytes) if block]
    if len(known) == 1:
        block = known[0]
        return annotate(docs, "text", lambda texts: scan(texts, block), fields, keep, block_bytes=SHARD_BYTES).withColumn(
            "items", F.array_sort("items"))

    def search_blocks(texts: pa.Array) -> list:
        parts = [scan(texts, block) for block in known]
        data, offsets = raw_bytes(texts)
        words = split_words(LOWER[data], offsets, ALPHANUMERIC)
        items, spans, hits = [], [], []
        for i in range(len(texts)):
            items.append(sorted({x for part in parts for x in part[2][i].as_py()}))
            spans.append(join_spans([s for part in parts for s in part[3][i].as_py()]))
            own = words.start[words.bounds[i]:words.bounds[i + 1]] - offsets[i]
            hits.append(sum(int(((own >= s["start"]) & (own < s["end"])).sum()) for s in spans[-1]))
        return [np.diff(words.bounds), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    return annotate(docs, "text", search_blocks, fields, keep, block_bytes=SHARD_BYTES)


def join_spans(spans: list[dict]) -> list[dict]:
    """Sorted spans with overlapping ones merged."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def without_spans(text: str, spans: str):
    """SQL for `text` with the byte ranges in `spans` cut out."""
    raw = F.encode(F.col(text), "UTF-8")
    cut = F.transform(F.col(spans), lambda s, i: F.substring(
        raw, F.when(i == 0, 1).otherwise(F.get(F.col(spans), i - 1)["end"] + 1),
        s["start"] - F.when(i == 0, 0).otherwise(F.get(F.col(spans), i - 1)["end"])))
    rest = F.substring(raw, F.element_at(F.col(spans), -1)["end"] + 1, F.octet_length(F.col(text)))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(
        F.concat(F.array_join(F.transform(cut, lambda x: F.decode(x, "UTF-8")), ""), F.decode(rest, "UTF-8")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with benchmark text: hit words and items, per document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with their own columns."""
    return find_benchmark_text(docs, benchmark, docs.columns).where("n_hit = 0").select("row.*")
