"""Language identification in two steps: the language family first, then
one-versus-one linear support vector machines among the family's languages.

Features are the relative frequencies of a text's letter triples, hashed into a
fixed number of columns, so a model is one small weight matrix and a text is
scored by adding up weights.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.texts import annotate, raw_bytes
from floodlens.sources.tables import read_table

FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
    "hi": "indic", "bn": "indic", "mr": "indic", "gu": "indic", "pa": "indic", "ur": "indic",
}
UNDETERMINED = "und"
TRIPLE_COLUMNS = 1 << 13
TRAINING_TEXTS = 500  # per language, a random sample

# Letters keep their own class, all else is one gap.
LETTER_CLASS = np.zeros(256, np.uint32)
LETTER_CLASS[0x61:0x7B] = range(1, 27)
LETTER_CLASS[0x80:] = range(27, 155)


def triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed columns of every letter triple, and where each text's begin."""
    data, offsets = raw_bytes(pc.utf8_lower(texts.cast(pa.string())))
    kind = np.concatenate([LETTER_CLASS[data], np.zeros(2, np.uint32)])
    first, second, third = kind[:-2], kind[1:-1], kind[2:]
    mixed = (first * np.uint32(24593) + second * np.uint32(769) + third) * np.uint32(2654435761)
    used = (second > 0) & ((first > 0) | (third > 0))
    last = offsets[1:][np.diff(offsets) > 0]
    used[last - 1] = False
    used[last[np.diff(np.concatenate([[0], last])) > 1] - 2] = False
    places = np.concatenate([[0], np.cumsum(used)])
    return (mixed >> np.uint32(32 - 13))[used], places[offsets]


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights (last: intercept) of a linear SVM for y in {-1, 1}, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    norm = (x * x).sum(1) + 0.5 / cost
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / cost) / norm[i], 0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w


class Votes(NamedTuple):
    """One-versus-one classifiers: pair k's weights are column k, positive for `pairs[k][0]`."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def choose(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most pair votes (ties: the larger margins), and the
        sure share of its own votes, from 0 to 1."""
        votes, support = np.zeros((2, len(sums), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            sure = 1 / (1 + np.exp(-np.clip(2 * sums[:, k], -30, 30)))
            for side, share in ((a, sure), (b, 1 - sure)):
                votes[:, side] += share > 0.5
                support[:, side] += share
        best = np.argmax(votes * 1e6 + support, axis=1)
        return best, support[np.arange(len(sums)), best] / max(1, len(self.classes) - 1) if self.pairs else np.ones(len(sums))


def fit_votes(x: np.ndarray, labels: np.ndarray) -> Votes:
    classes = sorted(set(labels.tolist()))
    pairs = list(combinations(range(len(classes)), 2))
    weights = np.zeros((x.shape[1] + 1, len(pairs)))
    for k, (a, b) in enumerate(pairs):
        own = (labels == classes[a]) | (labels == classes[b])
        weights[:, k] = fit_svm(x[own], np.where(labels[own] == classes[a], 1.0, -1.0))
    return Votes(classes, pairs, weights)


class LanguageModel(NamedTuple):
    """`scale` turns triple frequencies into features; `within` has each family's own classifiers."""

    scale: np.ndarray
    families: Votes
    within: dict[str, Votes]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        columns, bounds = triples(texts)
        count = np.diff(bounds)

        def sums(votes: Votes) -> np.ndarray:
            out = np.zeros((len(texts), len(votes.pairs)))
            for k in range(len(votes.pairs)):
                total = np.concatenate([[0], np.cumsum((votes.weights[:-1, k] * self.scale)[columns])])
                out[:, k] = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(count, 1) + votes.weights[-1, k]
            return out

        family, score = self.families.choose(sums(self.families))
        language = np.full(len(texts), UNDETERMINED, object)
        for i, name in enumerate(self.families.classes):
            own = family == i
            if own.any():
                best, sure = self.within[name].choose(sums(self.within[name]))
                language[own] = np.array(self.within[name].classes, object)[best[own]]
                score[own] *= sure[own]
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        return np.where(lettered, language, UNDETERMINED).tolist(), np.where(lettered, score, 0.0)


def fit_language_model(labelled: DataFrame, families: dict[str, str] = FAMILIES, sample: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on about `sample` random texts of each language in (text, lang). A
    language without an entry in `families` is a family of its own. None if
    nothing is labelled."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    drawn = labelled.sampleBy("lang", {lang: min(1.0, sample / n) for lang, n in counts.items()}, seed=7)

    def features(texts: pa.Array) -> list:
        columns, bounds = triples(texts)
        tables = [np.unique(columns[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
        return [pa.array([t[0].astype(np.int32) for t in tables], pa.list_(pa.int32())),
                pa.array([(t[1] / max(t[1].sum(), 1)).astype(np.float32) for t in tables], pa.list_(pa.float32()))]

    rows = annotate(drawn, "text", features, "columns array<int>, shares array<float>", ["lang"]).select(
        "row.lang", "columns", "shares").toArrow()
    langs = np.array(rows["lang"].to_pylist(), object)
    x = np.zeros((len(langs), TRIPLE_COLUMNS), np.float32)
    for i, (columns, shares) in enumerate(zip(rows["columns"], rows["shares"])):
        x[i, columns.values.to_numpy()] = shares.values.to_numpy()
    scale = 1 / np.sqrt(x.mean(0) + 1e-5)
    x *= scale
    family = np.array([families.get(lang, lang) for lang in langs], object)
    return LanguageModel(scale, fit_votes(x, family), {f: fit_votes(x[family == f], langs[family == f]) for f in set(family)})


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Predict the language of every whole text. Returns `row` (the columns in
    `keep`), `lang_pred` and `score`, the product of the shares of sure votes for
    family and language. A text that is null or has no letter is `und` with score
    0; so is every text if the model saw no labels."""
    def compute(texts: pa.Array) -> list:
        if model is None:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        return [*model.predict(texts)]

    return annotate(docs, "text", compute, "lang_pred string, score double", keep)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, by a hash
    of their id, is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(docs, fit_language_model(docs.where(~held_out)), ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop the documents whose language can't be told: those that are null or
    have no letter. The others stay even if no document is labelled."""
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, docs.columns)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")
