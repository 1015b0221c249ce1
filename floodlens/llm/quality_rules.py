"""Quality rules: an ordered list of threshold conditions learned from labelled
statistics and applied as one conditional expression.

Rules are found by sequential covering. Each rule starts empty and grows by the
threshold that best separates the texts still uncovered, is pruned on texts set
aside, and is kept if it is right often enough there; the texts it covers are then
left out and the next rule is sought.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.texts import annotate, labelled_sample
from floodlens.sources.tables import read_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_marks")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
WINDOW = 3
MIN_WORDS = 50
TRAINING_ROWS = 10_000  # per label, a random sample
MIN_PRECISION = 0.9
MIN_COVERED = 5

# What rules may test: each a ratio of two statistics.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_rate": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capital_rate": ("n_capitals", "word_chars"),
    "mark_rate": ("n_marks", "n_words"),
    "line_length": ("n_words", "n_lines"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    found = np.zeros(len(words), bool)
    again = np.flatnonzero(np.fromiter((count[w] > 1 for w in windows), bool, len(windows)))
    for i in range(WINDOW):
        found[again + i] = True
    return int(found.sum())


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The statistics of one text, in the order of STATISTICS; a null text has zeros."""
    if not text:
        return (0,) * len(STATISTICS)
    words = text.split()
    byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    spaces = byte[0x20] + byte[0x09:0x0E].sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(byte.sum() - byte[0x80:0xC0].sum() - spaces), int(byte[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated_words(words), int(byte[0x41:0x5B].sum()), len(lines),
            int(byte[list(MARKS)].sum()))


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document: `row` (the columns in `keep`) and the statistics."""
    def compute(texts: pa.Array) -> list:
        rows = np.array([text_statistics(t) for t in texts.cast(pa.binary()).to_pylist()], np.int64)
        return list(rows.reshape(-1, len(STATISTICS)).T)

    return annotate(docs, "text", compute, ", ".join(f"{s} long" for s in STATISTICS), keep)


class Test(NamedTuple):
    """`ratio` is at least `least`, or below it if `under`."""

    ratio: str
    under: bool
    least: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return (x[self.ratio] >= self.least) != self.under

    def column(self) -> Column:
        top, bottom = RATIOS[self.ratio]
        ratio = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        return ratio < self.least if self.under else ratio >= self.least


def covers(rule: list[Test], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (t.holds(x) for t in rule), np.ones(n, bool))


def best_test(x: dict[str, np.ndarray], bad: np.ndarray, open_: np.ndarray) -> Test | None:
    """The test with the largest information gain for bad texts among the open ones."""
    base = np.log2(bad[open_].mean())
    best, found = 1e-9, None
    for name, values in x.items():
        order = np.argsort(values[open_], kind="stable")
        ordered, hits = values[open_][order], np.cumsum(bad[open_][order])
        cut = np.flatnonzero(ordered[1:] > ordered[:-1])
        below, n = hits[cut], cut + 1
        for under, good, size in ((True, below, n), (False, hits[-1] - below, len(ordered) - n)):
            gain = good * (np.log2(np.maximum(good, 1e-9) / size) - base)
            if len(gain) and gain.max() > best:
                i = int(np.argmax(gain))
                best, found = gain[i], Test(name, under, float((ordered[cut[i]] + ordered[cut[i] + 1]) / 2))
    return found


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Test]]:
    """Rules for bad texts, the most certain parts of the data first. Two thirds
    of the rows grow rules, the rest prune and judge them."""
    n = len(bad)
    judge = np.random.default_rng(3).permutation(n) % 3 == 0
    left, rules = np.ones(n, bool), []
    while True:
        rule: list[Test] = []
        open_ = left & ~judge
        while bad[open_].any() and not bad[open_].all():
            test = best_test(x, bad, open_)
            if test is None:
                break
            rule.append(test)
            open_ &= test.holds(x)

        def worth(rule: list[Test]) -> float:
            hit = covers(rule, x, n) & left & judge
            return (2 * bad[hit].sum() - hit.sum()) / max(hit.sum(), 1)

        rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=worth, default=[])
        hit = covers(rule, x, n) & left
        if not rule or hit.sum() < MIN_COVERED or bad[hit & judge].sum() < MIN_PRECISION * max((hit & judge).sum(), 1):
            return rules
        rules.append(rule)
        left &= ~hit


def fit_rules(labelled: DataFrame) -> list[list[Test]]:
    """Learn from a sample of (text, quality 0/1) whose statistics the driver can hold."""
    labelled = labelled.where("text is not null and quality is not null").select("text", "quality")
    rows = with_statistics(labelled, ["quality"]).select("row.quality", *STATISTICS).toPandas()
    x = {name: (rows[top] / rows[bottom].clip(lower=1)).to_numpy() for name, (top, bottom) in RATIOS.items()}
    return learn_rules(x, rows["quality"].to_numpy() == 0)


def verdict(rules: list[list[Test]]) -> Column:
    """The rules as one ordered expression: false at the first that holds, else true."""
    case = F
    for rule in rules:
        case = case.when(reduce(Column.__and__, (t.column() for t in rule)), F.lit(False))
    return case.otherwise(True) if rules else F.lit(True)


def base_failed() -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of every document and whether the base and learned rules keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    rules = fit_rules(labelled_sample(docs, labels, "quality", TRAINING_ROWS))
    found = with_statistics(docs, ["doc_id"])
    return found.select("row.doc_id", *STATISTICS[:5], base_failed().alias("base_failed"),
                        (~base_failed() & verdict(rules)).alias("kept"))
