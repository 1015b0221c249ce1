"""Which tokens of two tokenizers cover the same text.

Both tokenizers' tokens are laid out by where they start and end in the text's bytes.
For each token start, an as-of merge finds the other side's covering token; both
directions together give all overlaps. Places where tokens of both sides end cut a
text into groups, and the two tokens that end there are linked. How often two ids are
linked in the whole corpus tells how well a link serves to translate one vocabulary
into the other.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.texts import annotate, raw_bytes, sums_by_text
from floodlens.llm.token_counts import SPLIT
from floodlens.session import checkpoint_dir
from floodlens.sources.tables import read_table

ALIGN_BYTES = 2 << 20  # of text aligned at a time
JOINED_WORDS = 500  # encoded as one text
LONG_WORD = 1000  # bytes
LONG_SPACE = re.compile(r"\s{1000}")  # too deep for the split pattern
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Tokens of both kinds may begin with a space but don't go on after a word's end.
WORD_END = re.compile(r"(?<=\S) (?!\Z)")
OTHER_SPACE = re.compile(r"\A | \Z|\s ")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, others from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer, given as the content of its JSON file."""

    def __init__(self, definition: str):
        self.slow = tokenizers.Tokenizer.from_str(definition)
        self.slow.encode_special_tokens = True
        letters = byte_letters()
        special = {t["id"] for t in json.loads(definition)["added_tokens"]}
        by_id = {i: t.encode() if i in special else bytes(map(letters.__getitem__, t)) for t, i in self.slow.get_vocab().items()}
        self.bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        ranks = {token: i for i, token in by_id.items() if i not in special}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space and each text."""
        return [self.slow.encode(" " + t, add_special_tokens=False).ids if LONG_SPACE.search(t) else self.fast.encode_ordinary(" " + t)
                for t in texts]


class PieceTokens:
    """A SentencePiece tokenizer, given as the content of its model file."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes = pa.array([bytes.fromhex(BYTE_PIECE.fullmatch(n)[1]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
                               for i, n in enumerate(names)], pa.binary())
        if any(re.search("[^▁]▁", n) for i, n in enumerate(names) if not self.pieces.is_control(i)):
            raise ValueError("pieces that go on after a word's end aren't supported")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space and each text; the model puts the space itself."""
        return self.pieces.encode(texts, num_threads=1)


def encode_words(side: ByteTokens | PieceTokens, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a space and each word, end to end, and how many each word has. Many words
    are encoded as one text; its tokens end where they do."""
    plain = words.to_pylist()
    texts = [" ".join(plain[i:i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)]
    ids = np.array([*chain.from_iterable(side.encode(texts))], np.int64)
    spelled, ends = raw_bytes(side.bytes.take(pa.array(ids)))
    if spelled.tobytes() == "".join(" " + t for t in texts).encode():
        word_ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
        return ids, np.diff(np.searchsorted(ends[1:], word_ends, "right"), prepend=0)
    found = side.encode(plain)
    return np.array([*chain.from_iterable(found)], np.int64), np.array([*map(len, found)], np.int64)


def encode_texts(sides: tuple[ByteTokens, PieceTokens], texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per side, the ids of all texts end to end, and how many each text has. Every
    distinct word is encoded once."""
    parts = [WORD_END.split(t) if OTHER_SPACE.search(t) else t.split(" ") for t in texts]
    words = pa.array([w for own in parts for w in own], pa.string()).dictionary_encode()
    # Words with space at an end, which could join their neighbour's, are encoded alone.
    trimmed = pc.binary_length(pc.utf8_trim_whitespace(words.dictionary)).to_numpy()
    size = pc.binary_length(words.dictionary).to_numpy()
    plain = (trimmed == size) & (size > 0) & (size < LONG_WORD)
    number = np.empty(len(size), np.int64)
    number[np.append(np.flatnonzero(plain), np.flatnonzero(~plain))] = np.arange(len(size))
    at = number[words.indices.to_numpy()]
    together, alone = words.dictionary.filter(pa.array(plain)), words.dictionary.filter(pa.array(~plain)).to_pylist()
    bounds, encoded = np.cumsum([0, *map(len, parts)]), []
    for side in sides:
        flat, sizes = encode_words(side, together)
        others = side.encode(alone)
        flat = np.concatenate([flat, np.array([*chain.from_iterable(others)], np.int64)])
        sizes = np.concatenate([sizes, np.array([*map(len, others)], np.int64)])
        first, count = (np.cumsum(sizes) - sizes)[at], sizes[at]
        ends = np.cumsum(count)
        encoded.append((flat[np.repeat(first - ends + count, count) + np.arange(ends[-1])], sums_by_text(count, bounds)))
    return encoded


class Side(NamedTuple):
    """One side's tokens of a block: ids, byte ranges in the block and text numbers."""

    id: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def lay_out(ids: np.ndarray, sizes: np.ndarray, token_bytes: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[Side, np.ndarray]:
    """Place tokens in a block of texts, and tell which texts they spell exactly."""
    spelled, ends = raw_bytes(token_bytes.take(pa.array(ids)))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first, last = ends[bounds[:-1]], ends[bounds[1:]]
    same = last - first == np.diff(offsets)
    if not same.all() or not np.array_equal(spelled, data):
        same &= [bool(s) and np.array_equal(spelled[i:j], data[k:m]) for s, i, j, k, m in zip(same, first, last, offsets, offsets[1:])]
    text = np.repeat(np.arange(len(sizes)), sizes)
    shift = (offsets[:-1] - first)[text] if (offsets[:-1] != first).any() else 0
    return Side(ids, ends[:-1] + shift, ends[1:] + shift, text), same


def overlaps(a: Side, b: Side) -> np.ndarray:
    """Token numbers (of a, of b) of all pairs that share a byte. Starts are places in
    the block, so they keep documents apart: each begins with a token on both sides."""
    left = pd.DataFrame({"start": a.start, "a": np.arange(len(a.id))})
    right = pd.DataFrame({"start": b.start, "b": np.arange(len(b.id))})
    covering = pd.merge_asof(left, right, on="start")
    # Tokens that start together have met already.
    covered = pd.merge_asof(right, left, on="start")
    covered = covered[a.start[covered["a"]] != b.start]
    return np.concatenate([covering[["a", "b"]].to_numpy(), covered[["a", "b"]].to_numpy()])


def group_texts(a: Side, b: Side, cuts: np.ndarray, n_texts: int) -> pa.Array:
    """The groups of each text as `a1,a2|b1;a3|b2,b3`, given all places where both
    sides' tokens end."""
    own, other = np.searchsorted(cuts, a.end), np.searchsorted(cuts, b.end)
    at_a = np.arange(len(own)) + np.searchsorted(other, own, "left")
    at_b = np.arange(len(other)) + np.searchsorted(own, other, "right")
    ids, marks = np.empty(len(own) + len(other), np.int64), np.empty(len(own) + len(other), np.int64)
    ids[at_a], ids[at_b] = a.id, b.id
    marks[at_a] = np.where(cuts[own] == a.end, 1, 0)
    marks[at_b] = np.where(cuts[other] == b.end, 2, 0)
    last = np.flatnonzero(np.diff(b.text, append=-1))
    marks[at_b[last]] = 3
    words = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(marks)), "")
    counts = np.bincount(a.text, minlength=n_texts) + np.bincount(b.text, minlength=n_texts)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), words), "")


@lru_cache(maxsize=2)
def both_sides(definition: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(definition), PieceTokens(model)


def align_tokens(docs: DataFrame, definition: str, model: bytes, keep: list[str]) -> DataFrame:
    """Align the tokens of two tokenizers in a space and the text, for every text.

    `definition` is the content of a byte-level BPE's JSON file (side a), `model` that
    of a SentencePiece model, which puts the space itself (side b). Strings of special
    tokens are plain text.

    Returns `row` (the columns in `keep`), `n_a`, `n_b`, `n_overlaps`, `n_groups`,
    `groups` (ids in order: `a1,a2|b1;a3|b2,b3`) and `links`: the ids that end
    together, with how often. A null or empty text, and one that either side doesn't
    spell byte for byte, has no tokens.
    """
    def compute(texts: pa.Array) -> list:
        sides = both_sides(definition, model)
        plain = [t or "" for t in texts.to_pylist()]
        data, offsets = raw_bytes(pa.array([" " + t for t in plain], pa.string()))
        placed = [lay_out(ids, sizes, side.bytes, data, offsets) for (ids, sizes), side in zip(encode_texts(sides, plain), sides)]
        good = placed[0][1] & placed[1][1] & (np.diff(offsets) > 1)
        a, b = (side if good.all() else Side(*(column[good[side.text]] for column in side)) for side, _ in placed)
        pairs = overlaps(a, b)
        linked = pairs[a.end[pairs[:, 0]] == b.end[pairs[:, 1]]]
        cuts = np.sort(a.end[linked[:, 0]])
        # Distinct pairs of ids of each text.
        radix, other = len(sides[0].bytes), len(sides[1].bytes)
        packed, times = np.unique((a.text[linked[:, 0]] * radix + a.id[linked[:, 0]]) * other + b.id[linked[:, 1]], return_counts=True)
        rest, ids_b = np.divmod(packed, other)
        text, ids_a = np.divmod(rest, radix)
        links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (ids_a, ids_b, times)], ["a", "b", "n"])
        n = len(plain)
        counts = [np.bincount(text, minlength=n) for text in (a.text, b.text, a.text[pairs[:, 0]], a.text[linked[:, 0]])]
        return [*counts, group_texts(a, b, cuts, n),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), links)]

    return annotate(docs, "text", compute, "n_a long, n_b long, n_overlaps long, n_groups long, groups string, "
                    "links array<struct<a:int,b:int,n:int>>", keep, block_bytes=ALIGN_BYTES)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: (a, b, n). One id's bytes end
    with the other's, so there are at most as many pairs as the two vocabularies have
    bytes, for any corpus."""
    return aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `n_links`, `n_best` (links whose count is the highest of their b id, ties
    included) and `count_sum` (the links' counts) to aligned texts."""
    table = counts.toPandas()
    pair = table["a"].to_numpy(np.int64) << 32 | table["b"].to_numpy(np.int64)
    order = np.argsort(pair)
    pair, n = pair[order], table["n"].to_numpy(np.int64)[order]
    best = (table["n"] == table.groupby("b")["n"].transform("max")).to_numpy(bool)[order]
    schema = aligned.select("*", *(F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum"))).schema

    def add(batches):
        for batch in batches:
            links = batch.column(batch.schema.get_field_index("links"))
            flat = links.flatten()
            a, b, times = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
            at = np.searchsorted(pair, a << 32 | b)
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
            sums = [sums_by_text(x, bounds) for x in (times, times * best[at], times * n[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], names=schema.names)

    return aligned.mapInArrow(add, schema)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document. The aligned texts are written to the
    shared checkpoint folder, as their links are read twice. `tokenizer_dir` defaults
    to the folder that TOKENIZER_DIR names."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes(), ["doc_id"])
    path = f"{checkpoint_dir(spark).rstrip('/')}/aligned-{uuid4().hex}"
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.select("row.doc_id", "n_a", "n_b", "n_overlaps", "n_groups", digest.alias("groups_sha256"), "links").write.parquet(path)
    aligned = spark.read.parquet(path)
    return score_links(aligned, link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
