"""SimHash near-duplicates by the generalised pigeonhole principle.

Two fingerprints that differ in at most d bits differ, in some of m parts of the
64 bits, in no more bits than that part's threshold, if the thresholds add up to
d - m + 1 (-1 leaves a part out). Correlated bits share a part; a dynamic program
picks the thresholds with the fewest estimated candidates over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from floodlens.llm.components import connected_components
from floodlens.llm.texts import annotate
from floodlens.session import checkpoint_dir
from floodlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
PAIRED_BUCKET = 32
BITS = 64


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is in over half of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    start = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    last = max(1, len(words) - size + 1)
    ends = (start[min(size, len(words)):] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    hashes = map(xxh64_intdigest, map(line.__getitem__, map(slice, start[:last].tolist(), ends)), repeat(HASH_SEED))
    for at in range(0, last, 1 << 16):
        some = np.fromiter(hashes, np.uint64, min(last - at, 1 << 16))
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, keep: list[str], size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: `row` (the columns in `keep`) and its `fingerprint`
    as a long. A null or wordless text has fingerprint zero."""
    def compute(texts: pa.Array) -> list:
        return [pa.array([fingerprint(t, size) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())]

    return annotate(docs, "text", compute, "fingerprint long", keep)


class Part(NamedTuple):
    bits: list[int]
    threshold: int


def bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            rows += len(values)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()),
                                          pa.array([*both.ravel().tolist(), rows], pa.int64())], names=["cell", "n"])

    cells = fingerprints.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in cells:
        found[cell] = n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def correlated_groups(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from the most correlated bits left."""
    share = both / max(total, 1)
    p = share.diagonal()
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    related = np.where(spread > 0, np.abs(share - np.outer(p, p)) / np.where(spread > 0, spread, 1), 0)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for i in range(parts):
        width = (BITS - sum(map(len, groups))) // (parts - i)
        group = [left.pop(int(np.argmax(related[np.ix_(left, left)].sum(1))))]
        while len(group) < width:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(1)))))
        groups.append(group)
    return groups


def plan_parts(total: int, both: np.ndarray, max_distance: int) -> list[Part]:
    """The parts and thresholds with the least estimated work: probes sent plus
    pairs that agree, from each bit's share of ones over all fingerprints."""
    p = both.diagonal() / max(total, 1)
    differ = 2 * p * (1 - p)
    best: tuple[float, list[Part]] = (np.inf, [])
    for parts in range(2, max_distance + 3):
        groups = correlated_groups(total, both, parts)
        budget = max_distance - parts + 1
        # Cheapest way to spend each sum of thresholds on the parts so far.
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in groups:
            near = np.array([1.0])
            for bit in bits:
                near = np.convolve(near, [1 - differ[bit], differ[bit]])
            longer: dict[int, tuple[float, list[Part]]] = {}
            for threshold in range(-1, max_distance + 1):
                probes = sum(len(list(combinations(bits, r))) for r in range(threshold + 1))
                cost = total * probes + total * total / 2 * near[:threshold + 1].sum()
                for spent, (so_far, chosen) in plans.items():
                    if so_far + cost < longer.get(spent + threshold, (np.inf,))[0]:
                        longer[spent + threshold] = so_far + cost, [*chosen, Part(bits, threshold)]
            plans = longer
        best = min(best, plans.get(budget, best), key=lambda x: x[0])
    return [part for part in best[1] if part.threshold >= 0]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ball(bits: list[int], radius: int) -> list[int]:
    """Every change of at most `radius` of the bits, as XOR masks."""
    return [signed(sum(1 << b for b in some)) for r in range(radius + 1) for some in combinations(bits, r)]


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that join exactly the fingerprints within `max_distance` bits,
    directly or over others that also are.

    Buckets of few fingerprints are verified pair by pair. The members of larger
    ones are joined through the values half the distance away from each: two
    fingerprints share such a value exactly if they are close enough, at most one
    ball of fingerprints can meet in it, and one of these stands for all. So the
    work stays in proportion to the fingerprints, however many are alike.
    `fingerprints` holds distinct longs; `max_distance` must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    parts = plan_parts(*bit_counts(fingerprints), max_distance)
    probes = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(signed(sum(1 << b for b in part.bits))).alias("mask"),
                                F.array(*map(F.lit, ball(part.bits, part.threshold))).alias("changes"))
                       for i, part in enumerate(parts)))
    sent = (fingerprints.select("fingerprint", F.explode(probes).alias("p"))
            .select("fingerprint", "p.part", "p.mask", F.explode("p.changes").alias("change"))
            .select("fingerprint", "part", (F.col("change") == 0).alias("exact"),
                    F.col("fingerprint").bitwiseXOR(F.col("change")).bitwiseAND(F.col("mask")).alias("bucket")))
    met = sent.groupBy("part", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sent = sent.join(met, ["part", "bucket"]).checkpoint()
    few = sent.where(F.col("n") <= PAIRED_BUCKET)
    other = few.where("exact").select("part", "bucket", F.col("fingerprint").alias("other"))
    verified = few.join(other, ["part", "bucket"]).where(
        (F.col("fingerprint") != F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance))
    halves = F.array(*map(F.lit, ball(list(range(BITS)), max_distance // 2)))
    middles = (sent.where(F.col("n") > PAIRED_BUCKET).select("fingerprint").distinct()
               .select("fingerprint", F.explode(halves).alias("change"))
               .groupBy(F.col("fingerprint").bitwiseXOR(F.col("change")).alias("middle"))
               .agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
               .select(F.array_min("near").alias("a"), F.explode("near").alias("b")))
    return verified.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).unionByName(middles).where("a <> b")


def fingerprint_groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """Group the fingerprints of (doc_id, fingerprint) rows. Returns one row per
    distinct fingerprint: its group's smallest doc_id as `component_id` (nulls
    last) and a fingerprint of that document as `first`."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(close_pairs(distinct.select("fingerprint"), max_distance))
    alone = F.struct(F.lit(-1).alias("step"), F.col("fingerprint").alias("name"))
    found = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", alone).alias("component"))
    first = found.groupBy("component").agg(
        F.min(F.struct(F.col("least").isNull().alias("none"), "least", "fingerprint")).alias("first"))
    return found.join(first, "component").select(
        "fingerprint", F.col("first.least").alias("component_id"), F.col("first.fingerprint").alias("first"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns (doc_id, fingerprint, component_id), one row per document;
    `component_id` is the smallest doc_id of the group. Null and wordless texts
    have fingerprint zero and link like any other. Rows with a null doc_id link
    too; a group of such rows alone has a null component_id.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, ["doc_id"], size).select("row.doc_id", "fingerprint").checkpoint()
    groups = fingerprint_groups(prints, max_distance)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by 3-word SimHash within two bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    doc_id (nulls last), and one row of it where rows repeat."""
    checkpoint_dir(docs.sparkSession)
    keyed = with_fingerprints(docs, docs.columns, size)
    prints = keyed.select("row.doc_id", "fingerprint").checkpoint()
    kept = fingerprint_groups(prints, max_distance).where("fingerprint = first").select(
        F.concat_ws(":", "component_id", "fingerprint").alias("key"))
    keyed = keyed.withColumn("key", F.concat_ws(":", "row.doc_id", "fingerprint"))
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("row.*")
