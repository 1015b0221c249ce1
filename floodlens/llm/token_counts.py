"""Token counts that follow edits without encoding whole texts again.

Every document keeps a segment tree over its pre-tokens: a leaf holds the
characters and tokens of a run of them, a node the sums of its leaves. An edit
finds its leaves by descending the character sums, encodes only these and enough
of the text around them for the pre-tokens to fall into step again, and updates
the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from floodlens.llm.texts import annotate

# How the rank files' vocabularies split text before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_TOKENS = 64  # pre-tokens in a new leaf
KEPT_COUNTS = 1 << 17


class Counter:
    """Counts tokens of texts by pre-token, remembering the counts of recent ones."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.split: Callable[[str], list[str]] = regex.compile(SPLIT).findall
        self.known: dict[str, int] = {}

    def count(self, token: str) -> int:
        found = self.known.get(token)
        if found is None:
            found = len(self.encoding.encode_ordinary(token))
            if len(token) < 64:
                if len(self.known) >= KEPT_COUNTS:
                    self.known.clear()
                self.known[token] = found
        return found

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each run of LEAF_TOKENS pre-tokens."""
        parts = self.split(text)
        counts = list(map(self.known.get, parts))
        if None in counts:
            counts = [self.count(p) if c is None else c for p, c in zip(parts, counts)]
        starts = range(0, len(parts), LEAF_TOKENS)
        return ([sum(map(len, parts[i:i + LEAF_TOKENS])) for i in starts], [sum(counts[i:i + LEAF_TOKENS]) for i in starts])


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> Counter:
    return Counter(ranks)


class CountTree:
    """Sums of characters and tokens over the leaves of one text. Node 1 is the
    root, the children of node i are 2i and 2i + 1, leaf k is node width + k."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.n_leaves = len(chars)
        self.width = 1 << max(0, self.n_leaves - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + self.n_leaves] = np.array([chars, tokens], np.int64).reshape(2, -1).T
        level = self.width
        while level > 1:
            pairs = self.sums[level:2 * level]
            self.sums[level // 2:level] = pairs[::2] + pairs[1::2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start = 1, 0
        while node < self.width:
            left = int(self.sums[2 * node, 0])
            node, start = (2 * node, start) if char < start + left else (2 * node + 1, start + left)
        return min(node - self.width, self.n_leaves - 1), start

    def leaves(self) -> np.ndarray:
        return self.sums[self.width:self.width + self.n_leaves]

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> CountTree:
        """Put new leaves in place of `first` to `last`. Sums change on the way up
        from them only, unless the number of leaves changes."""
        if len(chars) == last + 1 - first:
            nodes = np.arange(first, last + 1) + self.width
            self.sums[nodes] = np.array([chars, tokens], np.int64).T
            while nodes[0] > 1:
                nodes = np.unique(nodes // 2)
                self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]
            return self
        old = self.leaves().T.tolist()
        return CountTree(*(part[:first] + new + part[last + 1:] for part, new in zip(old, (chars, tokens))))


def apply_edit(text: str, tree: CountTree, start: int, length: int, new: str, known: Counter) -> tuple[str, CountTree, int]:
    """Replace `length` characters at `start` by `new`. Returns the new text, its
    tree and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    edited = text[:start] + new + text[end:]
    if not tree.n_leaves:
        return edited, CountTree(*known.leaves(edited)), len(edited)
    # A pre-token depends on the one before only through where it ends, and ends
    # by what follows it: begin one leaf early, go on until a boundary is met again.
    first, begin = tree.leaf_at(max(start - 1, 0))
    if first:
        first -= 1
        begin -= int(tree.leaves()[first, 0])
    last, stop = tree.leaf_at(max(end - 1, 0))
    leaves = tree.leaves()
    stop += int(leaves[last, 0])
    change = len(edited) - len(text)
    while True:
        after = stop + int(leaves[last + 1, 0]) if last + 1 < len(leaves) else stop
        # The next leaf only shows where pre-tokens end; it must begin with one of its own.
        inside = stop + change
        size, parts = 0, []
        for part in known.split(edited[begin:max(after + change, inside + 4)]):
            if begin + size >= inside:
                break
            parts.append(part)
            size += len(part)
        if begin + size == inside or after == stop:
            break
        last, stop = last + 1, after
    starts = range(0, len(parts), LEAF_TOKENS)
    chars = [sum(map(len, parts[i:i + LEAF_TOKENS])) for i in starts]
    tokens = [sum(map(known.count, parts[i:i + LEAF_TOKENS])) for i in starts]
    return edited, tree.replace(first, last, chars, tokens), size


def count_edited(docs: DataFrame, ranks: bytes, keep: list[str]) -> DataFrame:
    """Token counts of texts before and after their edits.

    `docs` has `text` and `edits`, an array of (start, length, text): characters
    to replace, applied in order, each to the result of those before. If it also
    has the `leaf_chars` and `leaf_tokens` of an earlier call, unedited text is not
    encoded at all. `ranks` is the content of a vocabulary's rank file.

    Returns `row` (the columns in `keep`), `n_tokens`, `n_tokens_edited`,
    `n_encoded` (characters encoded for the edits) and the edited text's leaves. A
    null text has no tokens and takes edits like an empty one; null edits change
    nothing; places outside the text move to its ends.
    """
    stored = tuple(c for c in ("leaf_chars", "leaf_tokens") if c in docs.columns)

    def compute(texts: pa.Array, edits: pa.Array, *leaves: pa.Array) -> list:
        known, rows = counter(ranks), []
        trees = zip(*(x.to_pylist() for x in leaves)) if len(leaves) == 2 else [(None, None)] * len(texts)
        for text, changes, (chars, tokens) in zip(texts.to_pylist(), edits.to_pylist(), trees):
            text = text or ""
            tree = CountTree(*((chars, tokens) if chars is not None and tokens is not None else known.leaves(text)))
            before, encoded = tree.tokens, 0
            for edit in changes or ():
                if edit:
                    text, tree, size = apply_edit(text, tree, edit["start"] or 0, edit["length"] or 0, edit["text"] or "", known)
                    encoded += size
            rows.append((before, tree.tokens, encoded, *tree.leaves().T.tolist()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    fields = "n_tokens long, n_tokens_edited long, n_encoded long, leaf_chars array<long>, leaf_tokens array<long>"
    return annotate(docs, "text", compute, fields, keep, also=("edits", *stored))


def edited_token_counts(edited: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token counts of (doc_id, text, edits) rows before and after the edits.
    `rank_file` defaults to a file of the folder that TOKENIZER_DIR names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = count_edited(edited, Path(rank_file).read_bytes(), ["doc_id"])
    return found.select("row.doc_id", "n_tokens", "n_tokens_edited", "n_encoded")
