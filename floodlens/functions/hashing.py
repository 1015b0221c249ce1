"""Seeded, order-free pseudo-random draws from row keys.

A draw is the first 8 hex digits of the lowercase MD5 of the key text, read as
an unsigned 32-bit integer and divided by 2^32. It depends only on the key and
the seed, never on row order or partitioning, so splits and samples repeat
exactly on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(*parts: Column | str) -> Column:
    """Join the parts with ':' as text (`a:b:...`); a null part makes the key
    null (no draw), as SQL string concatenation does."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def unit_draw(*parts: Column | str, seed: int = 42) -> Column:
    """Draw in [0, 1) from md5(part1:part2:...:seed)."""
    text = key_text(*parts, F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def duckdb_unit_draw(expr: str) -> str:
    """The same draw in DuckDB SQL, for oracle queries (`expr` is the key text)."""
    return f"(('0x' || substr(md5({expr}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"
