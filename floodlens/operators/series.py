"""Keyed time-series operators: latest rows, top-n per key, rolling sums, lags,
gaps and fixed-length samples.

Windows are partitioned by a site key (station or place), which bounds each
partition to one site's history; no operator here uses an unpartitioned window
over a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """Newest row per key by `order` (e.g. timestamp, then id), descending.

    Written as `row_number() == 1`: Spark plans a partial WindowGroupLimit
    before the shuffle, so each map task forwards at most one row per key and
    a hot key (one city with a large share of rows) never piles onto one
    reducer. Null order values sort last.
    """
    cols = cols if cols is not None else [c for c in df.columns if c not in keys]
    top = top_n_per_key(df, keys, [F.col(c).desc_nulls_last() for c in order], 1)
    return top.select(*keys, *cols)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], cols: list[str] | None = None) -> DataFrame:
    """The first row per key by `order` (ascending columns by default)."""
    cols = cols if cols is not None else [c for c in df.columns if c not in keys]
    return top_n_per_key(df, keys, order, 1).select(*keys, *cols)


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "__rn") -> DataFrame:
    """The first n rows per key by `order`, with their position 1..n.

    A `row_number() <= n` filter plans a WindowGroupLimit that also runs before
    the shuffle, so each map task forwards at most n rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rolling_sum(value: str, keys: list[str], order: str, n: int, full: bool) -> Column:
    """Trailing sum over the current row and the n−1 rows before it.

    Partial form: sum of the non-null values, null if none. Full form: only when
    all n rows exist and are non-null, else null.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    total = F.sum(F.col(value)).over(w)
    if not full:
        return total
    return F.when(F.count(F.col(value)).over(w) == n, total)


def lag_value(value: str, keys: list[str], order: str, k: int) -> Column:
    return F.lag(F.col(value), k).over(Window.partitionBy(*keys).orderBy(order))


def missing_days(df: DataFrame, key: str, day: str) -> DataFrame:
    """Calendar days between each key's first and last observed day that have no
    row, with the count per key. Each observed day is compared with the next one, so
    the rows are sorted once and only days in gaps are generated."""
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    gaps = df.where(F.col(day).isNotNull()).select(key, F.col(day).alias("__d"), following.alias("__next")).where(
        F.datediff("__next", "__d") > 1)
    total = F.sum(F.datediff("__next", "__d") - 1).over(Window.partitionBy(key))
    return gaps.withColumn("missing_days", total).select(
        key, F.explode(F.sequence(F.date_add("__d", 1), F.date_sub("__next", 1))).alias("date"), "missing_days")


def trailing_samples(df: DataFrame, key: str, order: str, value: str, n: int, static_cols: list[str]) -> DataFrame:
    """Row t (1-based) with t > n gives one sample: the n previous values in
    order, the key's first row's static values, and row t's value as target."""
    w = Window.partitionBy(key).orderBy(order)
    hist = F.collect_list(F.col(value)).over(w.rowsBetween(-n, -1))
    first_static = F.first(F.array(*[F.col(c).cast("double") for c in static_cols])).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.select(key, order, value, *static_cols)
            .withColumn("history", hist)
            .withColumn("static", first_static)
            .where(F.size("history") == n))
