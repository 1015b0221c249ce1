"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

One weight per hashed word is shared by all grades; each step from a grade to the
next has its own threshold. The probability of passing threshold k is
logistic(w·x - t_k), and their sum is the expected severity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.texts import ALPHANUMERIC, LOWER, annotate, hash_spans, labelled_sample, raw_bytes, split_words
from floodlens.sources.tables import read_table

WORD_COLUMNS = 1 << 18
TRAINING_TEXTS = 2500  # per label, a random sample
STEM_BYTES = (4, 5)
MIN_TEXTS = 5  # a word in fewer training texts has no weight
GRADES = 3


def word_columns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed columns of every word and of its first four and five bytes, which
    its inflected forms share; and where each text's begin."""
    data, offsets = raw_bytes(texts)
    data = LOWER[data]
    words = split_words(data, offsets, ALPHANUMERIC)
    stems = [hash_spans(data, words.start, np.minimum(words.start + n, words.end)) for n in STEM_BYTES]
    keys = np.stack([words.key, *stems], axis=1).ravel()
    return (keys >> np.uint64(64 - 18)).astype(np.int64), words.bounds * (1 + len(STEM_BYTES))


class SeverityModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text, from its distinct weighted words."""
        columns, bounds = word_columns(texts)
        used = np.flatnonzero(self.weights[columns])
        text = np.searchsorted(bounds, used, "right") - 1
        distinct = np.unique(text * WORD_COLUMNS + columns[used])
        score = np.bincount(distinct // WORD_COLUMNS, self.weights[distinct % WORD_COLUMNS], len(texts))
        return expit(score[:, None] - self.thresholds).sum(1)


def expit(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_columns(text: np.ndarray, column: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns whose words toxic and other texts use at clearly different
    rates, and by how many standard errors they differ."""
    n, n_toxic = len(toxic), max(int(toxic.sum()), 1)
    seen = np.bincount(column, minlength=WORD_COLUMNS)
    with_toxic = np.bincount(column[toxic[text]], minlength=WORD_COLUMNS)
    rate = seen / n
    error = np.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / max(n - n_toxic, 1))) + 1e-9
    z = (with_toxic / n_toxic - (seen - with_toxic) / max(n - n_toxic, 1)) / error
    used = np.flatnonzero((seen >= MIN_TEXTS) & (np.abs(z) > 5))
    return used, z[used]


def fit_ordinal(x: np.ndarray, grades: np.ndarray, sparsity: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that minimise the cumulative log loss plus `sparsity`
    times the sum of the weights' sizes, by accelerated proximal gradient steps.
    Row i of `x` has the features of a text of grade `grades[i]`."""
    passed = grades[:, None] > np.arange(max(1, grades.max()))
    levels = passed.shape[1]
    # Each weight's step is bounded by how its feature overlaps with the others.
    pace = 4 / levels / np.maximum((x * (x.sum(1, keepdims=True) + 1)).mean(0), 1e-9)
    rate = np.clip(passed.mean(0), 1e-3, 1 - 1e-3)
    w, thresholds, t = np.zeros(x.shape[1]), np.log(1 / rate - 1), 1.0
    ahead, ahead_t = w, thresholds
    for _ in range(steps):
        error = expit((x @ ahead)[:, None] - ahead_t) - passed
        new = ahead - pace * (x.T @ error.sum(1) / len(x))
        new = np.sign(new) * np.maximum(np.abs(new) - pace * sparsity, 0)
        new_t = np.maximum.accumulate(ahead_t + error.mean(0) * 4 / (1 + x.sum(1).mean()))
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_t = new + (t - 1) / after * (new - w), new_t + (t - 1) / after * (new_t - thresholds)
        w, thresholds, t = new, new_t, after
    return w, thresholds


def severity_grades(telling: np.ndarray, words: np.ndarray, toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grade 0 for texts that aren't toxic; toxic ones are cut into `grades` equal
    groups by the share of their words that toxic texts favour."""
    share = telling / np.maximum(words, 1)
    cuts = np.quantile(share[toxic], np.arange(1, grades) / grades) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, share, "left"), 0)


def fit_severity(labelled: DataFrame) -> SeverityModel | None:
    """Fit on a sample of (text, toxic 0/1) that the driver can hold. None if
    nothing is labelled."""
    labelled = labelled.where("text is not null and toxic is not null").select("text", "toxic")

    def features(texts: pa.Array) -> list:
        columns, bounds = word_columns(texts)
        return [np.diff(bounds), pa.array([np.unique(columns[a:b]) for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64()))]

    rows = annotate(labelled, "text", features, "words long, columns array<long>", ["toxic"]).select(
        "row.toxic", "words", F.col("columns").cast("array<int>").alias("columns")).toArrow().combine_chunks()
    if not len(rows):
        return None
    toxic = rows["toxic"].to_numpy() > 0
    column = rows["columns"].combine_chunks().flatten().to_numpy()
    text = np.repeat(np.arange(len(toxic)), pc.list_value_length(rows["columns"]).to_numpy())
    used, z = telling_columns(text, column, toxic)
    place = np.full(WORD_COLUMNS, -1)
    place[used] = np.arange(len(used))
    own = place[column] >= 0
    x = np.zeros((len(toxic), len(used)), np.float32)
    x[text[own], place[column[own]]] = 1
    grades = severity_grades(x[:, z > 0].sum(1), rows["words"].to_numpy(), toxic)
    weights = np.zeros(WORD_COLUMNS, np.float32)
    weights[used], thresholds = fit_ordinal(x, grades)
    return SeverityModel(weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel | None, keep: list[str]) -> DataFrame:
    """Expected severity (0 to the highest grade) of every whole text. Returns
    `row` (the columns in `keep`) and `severity`: 0 for a null or wordless text,
    null if the model saw no labels."""
    def compute(texts: pa.Array) -> list:
        if model is None:
            return [pa.nulls(len(texts), pa.float64())]
        return [np.where(np.diff(word_columns(texts)[1]) > 0, model.expected(texts), 0.0)]

    return annotate(docs, "text", compute, "severity double", keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document; `toxic` from one half up."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_severity(labelled_sample(docs, labels, "toxic", TRAINING_TEXTS))
    return score_severity(docs, model, ["doc_id"]).select("row.doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
