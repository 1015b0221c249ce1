"""Mix documents to target token shares by iterative proportional fitting.

Tokens are summed per cell of source, language and topic; raking scales the cells
until their sums meet the target share of every source, language and topic; each
document is then drawn with its cell's calibrated probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.llm.texts import annotate
from floodlens.sources.tables import read_table

# A document's topic is the one whose words it has most of, for its length.
TOPICS = {
    "legal": ["license", "copyright", "rights reserved", "warranty", "terms of"],
    "contact": ["@", "http", "www.", "+1 (", "tel."],
    "technical": ["token", "password", " = ", "{", "();"],
    "tabular": ["|", "\t"],
}
GENERAL = "general"
NO_VALUE = "none"
FLATTENING = 0.5
STEPS = 100
MARGINS = ["source", "lang", "topic"]
MAX_CELLS = 100_000


def token_weight_and_topic(texts: pa.Array) -> list:
    """Words of each text, and its topic; ties go to the topic listed first."""
    marks = {topic: [m.encode() for m in found] for topic, found in TOPICS.items()}
    tokens, topics = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        text = (text or b"").lower()
        hits = {topic: sum(map(text.count, found)) for topic, found in marks.items()}
        best = max(hits, key=hits.__getitem__)
        tokens.append(len(text.split()))
        topics.append(best if hits[best] else GENERAL)
    return [pa.array(tokens, pa.int64()), topics]


def flattened(sums: np.ndarray, power: float = FLATTENING) -> np.ndarray:
    """Shares in proportion to a power of the sums: large groups give way to small ones."""
    shares = np.where(sums > 0, sums, 0.0) ** power * (sums > 0)
    return shares / max(shares.sum(), 1e-300)


def rake(cells: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], steps: int = STEPS) -> np.ndarray:
    """Scale `cells` until the sums of each grouping have its target shares.
    `groups[d][i]` is cell i's group in grouping d. Groups that the cells can't
    fill stay empty, and the others share their part."""
    fitted = cells / max(cells.sum(), 1e-300)
    for _ in range(steps):
        before = fitted
        for group, target in zip(groups, targets):
            sums = np.bincount(group, fitted, len(target))
            wanted = np.where(sums > 0, target, 0)
            fitted = fitted * (wanted / max(wanted.sum(), 1e-300) / np.where(sums > 0, sums, 1))[group]
        if np.abs(fitted - before).sum() < 1e-9:
            break
    return fitted


def sampling_chances(sums: np.ndarray, fitted: np.ndarray, share: float) -> np.ndarray:
    """Each cell's chance to be drawn: in proportion to its fitted over its present
    size and at most 1, scaled so that `share` of all tokens stay."""
    ratio = np.where(sums > 0, fitted / np.where(sums > 0, sums, 1), 0)
    low, high = 0.0, 1 / max(ratio[ratio > 0].min(initial=1.0), 1e-300)
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (scale, high) if (np.minimum(1, ratio * scale) * sums).sum() < share * sums.sum() else (low, scale)
    return np.minimum(1.0, ratio * high)


def mix_sources(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = 0.5, seed: int = 11) -> DataFrame:
    """Draw documents so that their tokens meet the target shares of sources,
    languages and topics, keeping about `share` of all tokens.

    `targets` maps "source", "lang" or "topic" to a share per value; values left
    out get none. A margin without targets gets its present shares, flattened.
    Where too few tokens exist to meet a target, all of them stay.

    Returns one row per document drawn: `row` (its own columns), `topic`, `tokens`
    and `probability`. Null sources and languages are a value of their own. Texts
    that are null or have no word weigh nothing and share their cell's chance;
    a cell of such texts alone is left out. The draw hashes id and text, so that
    a rerun draws the same documents.
    """
    parts = annotate(docs, "text", token_weight_and_topic, "tokens long, topic string", docs.columns)
    parts = parts.select("row", "tokens", "topic", *(
        F.coalesce(f"row.{c}", F.lit(NO_VALUE)).alias(c) for c in ("source", "lang")))
    cells = parts.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"over {MAX_CELLS} combinations of {MARGINS}: group rare values first")
    sums = cells["tokens"].to_numpy(float)
    groups, wanted = [], []
    for margin in MARGINS:
        names, group = np.unique(cells[margin].to_numpy(str), return_inverse=True)
        given = (targets or {}).get(margin)
        groups.append(group)
        wanted.append(np.array([given.get(n, 0.0) for n in names]) if given else flattened(np.bincount(group, sums, len(names))))
    cells["probability"] = sampling_chances(sums, rake(sums, groups, wanted), share)
    # At most MAX_CELLS rows, so small enough to send everywhere.
    chances = docs.sparkSession.createDataFrame(cells.drop(columns="tokens"), "source string, lang string, topic string, probability double")
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    return parts.join(F.broadcast(chances), MARGINS).where(draw < F.col("probability")).select("row", "topic", "tokens", "probability")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for a mixture in which no source, language or topic dominates."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability")
