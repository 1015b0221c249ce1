"""Text columns as Arrow blocks, and their words as numpy arrays.

Tasks work on blocks of a few megabytes of text, so memory stays the same for
any partition size; only a single text larger than a block is held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

# Byte classes of words: everything but ASCII white space, and ASCII letters,
# digits and all other scripts.
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts and ends;
    a null text has no bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `block_bytes` of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield start, stop
        start = stop


def annotate(df: DataFrame, text: str, compute: Callable[..., list], fields: str, keep: list[str],
             also: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `fields` (a DDL string) that `compute` derives from blocks of a text
    column, and of the columns in `also`. Returns one row per input row: `row`, a
    struct of the columns in `keep`, then the fields, so no name of the input can
    clash with them."""
    given = 1 + len(also)
    carried = df.select(*(df[c].alias(f"x{i}") for i, c in enumerate((text, *also))), *(df[c].alias(f"c{i}") for i, c in enumerate(keep) if c != text))
    added = StructType.fromDDL(fields)
    passed = carried.schema.fields[:1] if text in keep else []
    schema = StructType([*passed, *carried.schema.fields[given:], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(0), block_bytes):
                part = batch.slice(start, stop - start)
                columns = [*part.columns[:len(passed)], *part.columns[given:]]
                found = compute(*part.columns[:given])
                yield pa.RecordBatch.from_arrays([*columns, *map(as_array, found)], names=schema.names)

    out = carried.mapInArrow(run, schema)
    row = F.struct(*(F.col("x0" if c == text else f"c{i}").alias(c) for i, c in enumerate(keep)))
    return out.select(row.alias("row"), *added.names)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """About `per_value` random (text, label) rows for each value of the column
    `label`. The labels are drawn first: they are few enough to send to the texts,
    which stay where they are."""
    labels = labels.where(labels["doc_id"].isNotNull() & labels[label].isNotNull()).select("doc_id", label)
    shares = {value: min(1.0, per_value / n) for value, n in labels.groupBy(label).count().collect()}
    drawn = labels.sampleBy(label, shares, seed=7) if shares else labels.limit(0)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", label)


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


class Words(NamedTuple):
    """Words of a block: `bounds[i]:bounds[i + 1]` are those of text i, `start`
    and `end` their byte offsets in the block, `key` a 64-bit hash of each."""

    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Runs of bytes of the class `letters`, none reaching over two texts."""
    inside = letters[data]
    padded = np.concatenate([[False], inside, [False]])
    opens = inside & ~padded[:-2]
    closes = inside & ~padded[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(np.searchsorted(start, offsets), start, end, hash_spans(data, start, end))


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    length = end - start
    keys = mix(length.astype(np.uint64))
    if not len(start):
        return keys
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    active, at = np.arange(len(start)), 0
    while len(active):
        rest = np.minimum(length[active] - at, 8).astype(np.uint64)
        chunk = eights[start[active] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * rest))
        keys[active] = mix(keys[active] ^ chunk)
        at += 8
        active = active[length[active] > at]
    return keys


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
