"""Licence texts and notices in documents.

The known wordings form one generalised suffix automaton over words. A text is
streamed through it, which gives at every word the longest stretch ending there that
stands in some wording. Long stretches are chained, in order, into spans of one
wording; a span that covers enough of it is a licence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.license_texts import PHRASES, TEMPLATES
from floodlens.llm.texts import ALPHANUMERIC, LOWER, annotate, raw_bytes, split_words
from floodlens.sources.tables import read_table

MATCH_WORDS = 4  # in a stretch that counts towards a span
GAP_WORDS = 30  # left out between two stretches, in the text or in the wording
COVERAGE = 0.75  # of a wording, for its label


class Match(NamedTuple):
    """A stretch of a text that a wording has: words `start` to `end` of the text."""

    start: int
    end: int
    state: int


class Span(NamedTuple):
    """Words of a text that follow a wording, and the share of the wording they cover."""

    template: int
    start: int
    end: int
    coverage: float


class SuffixAutomaton:
    """Recognises every stretch of every sequence added. State 0 is the empty one;
    `link` leads to the longest proper suffix that more places have."""

    def __init__(self, sequences: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            state = 0
            for place, word in enumerate(sequence, 1):
                state = self._append(state, word)
                self.ends[state].append((number, place))
        # A suffix ends wherever a longer stretch with that suffix does.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.link) - 1

    def _target(self, state: int, word: int) -> int:
        """The state after `word`, of stretches no longer than `state`'s and the word."""
        after, length = self.next[state][word], self.length[state] + 1
        if self.length[after] == length:
            return after
        shorter = self._add(length, dict(self.next[after]), self.link[after])
        self.link[after] = shorter
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._target(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._target(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest stretch ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            after = self.next[state].get(word)
            if after is not None:
                state, length = after, length + 1
            yield state, length


class Wordings:
    """The automaton of all phrases and templates, over numbered words."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        data, offsets = raw_bytes(pa.array([*phrases, *(text for _, text in templates)], pa.string()))
        found = split_words(LOWER[data], offsets, ALPHANUMERIC)
        self.words, codes = np.unique(found.key, return_inverse=True)
        sequences = [codes[i:j].tolist() for i, j in zip(found.bounds, found.bounds[1:])]
        self.sizes = [len(s) for s in sequences]
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(sequences)
        # The phrases that end where a state's stretches end, if these are long enough.
        self.phrases = [[(n, self.sizes[n]) for n, end in dict.fromkeys(ends) if n < self.n_phrases and end == self.sizes[n]]
                        for ends in self._suffixes()]

    def _suffixes(self) -> list[list[tuple[int, int]]]:
        """Per state, the sequences that are wholly a suffix of its longest stretch."""
        automaton, whole = self.automaton, [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(whole)), key=automaton.length.__getitem__):
            # A sequence's own state is the one it ends in; longer stretches lead there by links.
            own = [(n, end) for n, end in automaton.ends[state] if end == self.sizes[n]
                   and automaton.length[automaton.link[state]] < end <= automaton.length[state]]
            whole[state] = whole[automaton.link[state]] + own
        return whole

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Word numbers of hashed words; -1 for words that no wording has."""
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, -1)

    def scan(self, words: list[int], first: int) -> tuple[list[tuple[int, int]], list[Match]]:
        """Phrases (number, first word) in a run of known words that begins with word
        `first` of its text, and the stretches that can't be made longer."""
        places, matches, held, size = [], [], 0, 0
        for at, (state, length) in enumerate(self.automaton.statistics(words), first):
            if length <= size and size >= MATCH_WORDS:
                matches.append(Match(at - size, at, held))
            for n, n_words in self.phrases[state]:
                if length >= n_words:
                    places.append((n, at + 1 - n_words))
            held, size = state, length
        if size >= MATCH_WORDS:
            matches.append(Match(first + len(words) - size, first + len(words), held))
        return places, matches

    def chain(self, matches: list[Match]) -> list[Span]:
        """Chain matches, given in text order, that follow each other in one wording.
        Of each run of chained matches the one covering most is returned."""
        # (text start, text end, wording end, words covered) of the best chain by its last match.
        open_: dict[int, list[tuple[int, int, int, int]]] = {}
        best: dict[tuple[int, int], Span] = {}
        for start, end, state in matches:
            for n, place in self.automaton.ends[state]:
                if n < self.n_phrases:
                    continue
                size = end - start
                recent = [c for c in open_.get(n, ()) if start - c[1] <= GAP_WORDS]
                found = (start, end, place, size)
                for begin, before, before_place, covered in recent:
                    new = min(size, end - before, place - before_place)
                    if new > 0 and place - size - before_place <= GAP_WORDS and covered + new > found[3]:
                        found = (begin, end, place, covered + new)
                open_[n] = [*recent, found]
                span = Span(n, found[0], end, found[3] / self.sizes[n])
                if (n, found[0]) not in best or best[n, found[0]].coverage < span.coverage:
                    best[n, found[0]] = span
        return sorted(best.values(), key=lambda s: (s.start, s.template))


def find_licenses(docs: DataFrame, keep: list[str], phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Search whole texts for licence wordings. Letter case and punctuation don't count.

    Returns one row per document: `row` (the columns in `keep`), `n_words`, `phrases`
    (label and first word of every place of a phrase, in order), `spans` (label, byte
    range and coverage of stretches that follow `coverage` of a template or more) and
    `score`, the largest share of any wording that the text covers: 1 if it has a
    phrase. A null or wordless text has no places and scores 0.
    """
    known = Wordings(phrases, templates)
    shortest = min(known.sizes)

    def search(texts: pa.Array) -> list:
        data, offsets = raw_bytes(texts)
        words = split_words(LOWER[data], offsets, ALPHANUMERIC)
        codes = known.number(words.key)
        # Runs of known words within a text that are long enough for some wording.
        known_word = codes >= 0
        opens, closes = known_word & ~np.append(False, known_word[:-1]), known_word & ~np.append(known_word[1:], False)
        inner = words.bounds[(words.bounds > 0) & (words.bounds < len(codes))]
        opens[inner], closes[inner - 1] = known_word[inner], known_word[inner - 1]
        edges = np.column_stack([np.flatnonzero(opens), np.flatnonzero(closes) + 1])
        edges = edges[edges[:, 1] - edges[:, 0] >= shortest]
        places, matches = [[] for _ in texts], [[] for _ in texts]
        for text, start, end in zip((np.searchsorted(words.bounds, edges[:, 0], "right") - 1).tolist(), *edges.T.tolist()):
            found = known.scan(codes[start:end].tolist(), start)
            places[text] += found[0]
            matches[text] += found[1]
        phrase_rows, span_rows, scores = [], [], []
        for i, (begin, offset) in enumerate(zip(words.bounds.tolist(), offsets.tolist())):
            if i == len(texts):
                break
            spans = known.chain(matches[i])
            phrase_rows.append([{"label": known.labels[n], "start": at - begin} for n, at in places[i]])
            span_rows.append([{"label": known.labels[s.template], "start": int(words.start[s.start]) - offset,
                               "end": int(words.end[s.end - 1]) - offset, "coverage": s.coverage}
                              for s in spans if s.coverage >= coverage])
            scores.append(1.0 if places[i] else max((s.coverage for s in spans), default=0.0))
        return [np.diff(words.bounds), pa.array(phrase_rows, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
                pa.array(span_rows, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                                        ("coverage", pa.float64())]))), pa.array(scores, pa.float64())]

    return annotate(docs, "text", search, "n_words long, phrases array<struct<label:string,start:long>>, "
                    "spans array<struct<label:string,start:long,end:long,coverage:double>>, score double", keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and the licences found, for every document."""
    found = find_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
    starts, named = F.col("phrases.start"), F.col("phrases.label")
    return found.select(
        "row.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("spans.label"))), ",").alias("labels"), "score", "spans")
