"""Hard negatives: vectors of another label that score nearly as high as a positive.

Each vector is cut into segments, and each segment's mean and deviation are kept. The
scores of two vectors then lie within the products of their means plus or minus the
products of their deviations. Long segments rule out some vectors, shorter ones more;
only the rest are scored exactly. Anchors and rows meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodlens.session import checkpoint_dir

SCALE = 256  # steps to a unit: whole numbers make scores exact and repeatable
SEGMENTS = (4, 16)  # parts of a vector, level by level
BLOCK_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 12
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # a negative's score, in percent of the positive's
LONGEST = float(1 << 52)  # squared length, so that doubles hold every score exactly


def whole_numbers(vector: str) -> Column:
    """A vector in whole steps of 1 / SCALE. Null if it is null, or too long, or if any
    part is null or not finite."""
    parts = F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    square = F.aggregate(vector, F.lit(0.0), lambda total, v: total + (v.cast("double") * SCALE) ** 2)
    return F.when(square < LONGEST, F.transform(parts, lambda v: v.cast("int")))


def in_blocks(rows: DataFrame, size: int, *also: str) -> tuple[DataFrame, int]:
    """Rows in blocks of about `size`, numbered from 0, and how many blocks there are."""
    n = -(-rows.count() // size)
    numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int"))
    return numbered.groupBy("block").agg(F.collect_list(F.struct("vec_id", "label", "vector", *also)).alias("rows")), n


def padded(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as a matrix; missing parts of shorter ones are 0."""
    size = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(size), max(width, int(size.max(initial=0)))))
    matrix[np.arange(matrix.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Summaries:
    """Per level, the means and deviations of the segments of some vectors, scaled so
    that the sums of their products bound the scores."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        for parts in SEGMENTS:
            edges = np.linspace(0, vectors.shape[1], parts + 1).astype(int)
            sizes = np.diff(edges)
            edges, sizes = edges[:-1][sizes > 0], sizes[sizes > 0]
            if len(sizes):
                means = np.add.reduceat(vectors, edges, axis=1) / np.sqrt(sizes)
                squares = np.add.reduceat(vectors ** 2, edges, axis=1)
                self.levels.append((means, np.sqrt(np.maximum(squares - means ** 2, 0))))


def best_scores(block: Summaries, rows: np.ndarray, anchors: Summaries, anchor: int, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Score an anchor against `rows` of a block. Returns at least those rows that are
    among the k best of any window (lowest and highest score), and their scores."""
    for (means, spreads), (own_means, own_spreads) in zip(block.levels, anchors.levels):
        if len(rows) <= k:
            break
        whole = len(rows) == len(means)
        middle = (means if whole else means[rows]) @ own_means[anchor]
        spread = (spreads if whole else spreads[rows]) @ own_spreads[anchor] + 0.5  # more than any rounding
        low, high, keep = middle - spread, middle + spread, np.zeros(len(rows), bool)
        for least, most in windows:
            # At least k rows of the window score no lower than the k-th best lower bound.
            certain = low[(high <= most) & (low >= least)]
            if len(certain) > k:
                least = max(least, np.partition(certain, -k)[-k])
            keep |= (high >= least) & (low <= most)
        rows = rows[keep]
    vectors = block.vectors if len(rows) == len(block.vectors) else block.vectors[rows]
    return rows, vectors @ anchors.vectors[anchor]


def search(anchors: DataFrame, blocks: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """For each anchor and window, the k best rows of every block that have its label, or
    another: (anchor_id, reference, score, vec_id); `reference` tells the window."""
    # Each piece of the anchors goes to every block.
    pieces, _ = in_blocks(anchors, ANCHOR_ROWS, "windows")
    pairs = pieces.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.col("rows").alias("anchors")).join(blocks, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, ids, labels = -1, None, None, None
        for batch in batches:
            for i in range(len(batch)):
                if batch["block"][i].as_py() != number:
                    number, own = batch["block"][i].as_py(), batch["rows"][i].values
                    ids, labels = own.field("vec_id").to_numpy(), own.field("label").to_numpy()
                    block = Summaries(padded(own.field("vector")))
                yield from found(batch["anchors"][i].values, block, ids, labels)

    def found(asked: pa.Array, block: Summaries, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        width = block.vectors.shape[1]
        anchors = Summaries(padded(asked.field("vector"), width)[:, :width])
        rows_of: dict[int, np.ndarray] = {}
        out: list[tuple] = []
        for i, (anchor, label, windows) in enumerate(zip(*(asked.field(c).to_pylist() for c in ("vec_id", "label", "windows")))):
            if label not in rows_of:
                rows_of[label] = np.flatnonzero((labels == label) == same_label)
            limits = np.array([(w["least"], w["most"]) for w in windows], float).reshape(-1, 2)
            rows, scores = best_scores(block, rows_of[label], anchors, i, limits, k + same_label)
            others = ids[rows] != anchor
            rows, scores = rows[others], scores[others]
            for window, (least, most) in zip(windows, limits):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
                out.append((np.full(len(inside), anchor), np.full(len(inside), window["reference"]), scores[inside].astype(np.int64), ids[rows[inside]]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] or [np.zeros(0, np.int64)] * 4
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["anchor_id", "reference", "score", "vec_id"])

    return pairs.mapInArrow(run, "anchor_id long, reference long, score long, vec_id long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each anchor and window over all blocks, ranked from 1."""
    best = Window.partitionBy("anchor_id", "reference").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """Mine hard negatives for the anchors among labelled vectors.

    `vectors` has `vec_id`, `label` (whole numbers) and `embedding`. Scores are inner
    products of vectors in whole steps of 1 / 256; higher ones come first, ties by the
    smaller vec_id. An anchor's positives are its first `positives` other rows of the same
    label. For each, the first `negatives` rows of another label are returned whose score
    lies in `window`, percentages of the positive's score, ends included.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    Rows with a null id or label, or a null, non-finite or overlong vector, take no part;
    of rows that repeat an id, the one with the least label and vector does. Missing parts
    of shorter vectors count as 0. Anchors without positives or negatives give no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers("embedding").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asked"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asked")).alias("row")).select("vec_id", "row.*").checkpoint()
    blocks, n_blocks = in_blocks(rows, BLOCK_ROWS)
    blocks = blocks.checkpoint()
    anchors = rows.where("asked")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("reference"), F.lit(-LONGEST).alias("least"), F.lit(LONGEST).alias("most")))
    near = ranked(search(anchors.withColumn("windows", everything), blocks, n_blocks, positives, True), positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Positives with equal scores share a window.
    low, high = (F.col("positive_score") * percent / 100 for percent in window)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct(
        F.col("positive_score").alias("reference"), F.ceil(low).cast("double").alias("least"), F.floor(high).cast("double").alias("most"))).alias("windows"))
    far = ranked(search(anchors.join(windows, "vec_id"), blocks, n_blocks, negatives, False), negatives)
    far = far.select("anchor_id", F.col("reference").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
