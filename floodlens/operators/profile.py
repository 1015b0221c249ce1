"""Profiling operators: audits, descriptive statistics, correlations, bins.

Each is one or two aggregate passes; statistics rows are tiny and are joined
back as single-row broadcasts. Quantiles are exact, with linear interpolation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodlens.functions.rules import clean_number
from floodlens.session import checkpoint_dir


def quantiles(df: DataFrame, cols: list[str], at: list[float]) -> DataFrame:
    """One row with the exact quantiles of each column: q{k}_{i} is the k-th of `at`
    (from 1) for column i (from 0), null without values. NaN counts as null.

    Values are counted, split into ranges, and only the ranges that hold a
    wanted rank are sorted, so no task sees a whole column."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    values = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("c"), clean_number(F.col(c).cast("double")).alias("v"))
                                          for i, c in enumerate(cols)]))).where(F.col("v").isNotNull())
    counts = values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = counts.groupBy("c").agg(F.percentile_approx("v", [i / ranges for i in range(1, ranges)] or [0.5], 10000).alias("cuts"))
    parts = counts.join(F.broadcast(cuts), "c").select(
        "c", "v", "n", F.size(F.filter("cuts", lambda x: x < F.col("v"))).alias("part"))
    before = Window.partitionBy("c").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("c", "part").agg(F.sum("n").alias("size")).select(
        "c", "part", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
        F.sum("size").over(Window.partitionBy("c")).alias("total"))
    place = F.col("q") * (F.col("total") - 1)
    ranks = sizes.select("*", F.posexplode(F.array(*[F.lit(float(q)) for q in at])).alias("k", "q")).select(
        "c", "part", "start", "size", "k", place.alias("place"),
        F.explode(F.array(F.floor(place), F.ceil(place))).alias("rank")).where(
        (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("size"))).distinct()
    held = parts.join(F.broadcast(ranks.select("c", "part", "start").distinct()), ["c", "part"])
    upto = Window.partitionBy("c", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.select("c", "part", "v", "n", (F.col("start") + F.sum("n").over(upto)).alias("end"))
    found = held.join(F.broadcast(ranks.select("c", "part", "k", "place", "rank")), ["c", "part"]).where(
        (F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("n")))
    lo, hi = F.min("v"), F.max("v")
    each = found.groupBy("c", "k").agg(F.when(lo == hi, lo).otherwise(
        (F.ceil(F.first("place")) - F.first("place")) * lo + (F.first("place") - F.floor(F.first("place"))) * hi).alias("value"))
    return each.agg(*[F.max(F.when((F.col("c") == i) & (F.col("k") == k), F.col("value"))).alias(f"q{k + 1}_{i}")
                      for i in range(len(cols)) for k in range(len(at))])


def count_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often each value occurs per key: (keys, value, n). NaN counts as null, and
    nulls are left out."""
    v = clean_number(F.col(value).cast("double")).alias("value")
    return df.select(*keys, v).where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count("*").alias("n"))


def group_quantiles(counts: DataFrame, keys: list[str], at: list[float]) -> DataFrame:
    """Exact quantiles per group, from counted values: (keys, values, q), where `q` holds
    one quantile for each of `at`, with linear interpolation.

    All groups are cut at the same places into ranges of values. Only the ranges in which
    a group's wanted ranks fall are sorted, so a large group is spread over many tasks."""
    spark = counts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = counts.agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)] or [0.5], 10000).alias("cuts"))
    parts = counts.crossJoin(F.broadcast(cuts)).select(
        *keys, "value", "n", F.size(F.filter(F.coalesce("cuts", F.array()), lambda x: x < F.col("value"))).alias("part"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = parts.groupBy(*keys, "part").agg(F.sum("n").alias("size")).select(
        *keys, "part", (F.sum("size").over(upto) - F.col("size")).alias("start"), F.sum("size").over(upto).alias("end"), F.sum("size").over(group).alias("values"))
    place = F.col("at") * (F.col("values") - 1)
    ranks = sizes.select("*", F.posexplode(F.array(*(F.lit(float(q)) for q in at))).alias("k", "at")).select(
        *keys, "part", "start", "values", "k", place.alias("place"), F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place)))).alias("rank"),
        "end").where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end")))
    wanted = ranks.groupBy(*keys, "part", "start", "values").agg(F.collect_list(F.struct("k", "place", "rank")).alias("wanted"))
    within = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = parts.join(wanted, [*keys, "part"]).select(*keys, "values", "value", "n", "wanted", (F.col("start") + F.sum("n").over(within)).alias("last"))
    found = held.select(*keys, "values", "value", F.inline(F.filter(
        "wanted", lambda w: (w["rank"] < F.col("last")) & (w["rank"] >= F.col("last") - F.col("n")))))
    low, share = F.min("value"), F.first("place") - F.floor(F.first("place"))
    each = found.groupBy(*keys, "values", "k").agg((low + share * (F.max("value") - low)).alias("q"))
    return each.groupBy(*keys, "values").agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "q"))), lambda x: x["q"]).alias("q"))


def box_plots(df: DataFrame, keys: list[str], value: str, tolerance: float = 1e-6) -> DataFrame:
    """Box-plot figures per group: quartiles, the values outside the fences (1.5 quartile
    ranges beyond the quartiles) by more than `tolerance`, and the extremes of the rest."""
    checkpoint_dir(df.sparkSession)
    counts = count_values(df, keys, value).checkpoint()
    quartiles = group_quantiles(counts, keys, [0.25, 0.5, 0.75]).select(
        *keys, "values", *(F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))))
    reach = 1.5 * (F.col("q3") - F.col("q1")) + tolerance
    inside = F.col("value").between(F.col("q1") - reach, F.col("q3") + reach)
    return counts.join(quartiles, keys).groupBy(*keys, "values", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("least"), F.max(F.when(inside, F.col("value"))).alias("most"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("outliers")).select(
        *keys, "values", "q1", "median", "q3", F.least("least", "q1").alias("whisker_low"), F.greatest("most", "q3").alias("whisker_high"), "outliers")


def null_audit(df: DataFrame, nan_is_null: bool = True) -> DataFrame:
    """Nulls per column and in total; the '*' row carries the veracity, the
    percentage of rows without any null."""
    def is_missing(name: str) -> Column:
        c = F.col(name)
        dtype = dict(df.dtypes)[name]
        if nan_is_null and dtype in ("double", "float"):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    cols = df.columns
    any_missing = F.lit(False)
    for name in cols:
        any_missing = any_missing | is_missing(name)
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(~any_missing).alias("__complete"),
        *[F.count_if(is_missing(c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    total = sum((F.col(f"n{i}") for i in range(1, len(cols))), F.col("n0"))
    per_col = stats.select(F.col("__rows").alias("rows"), F.col("__complete"), F.inline(F.array(*rows)))
    star = stats.select(F.lit("*").alias("column"), total.alias("nulls"),
                        (F.lit(100.0) * F.col("__complete") / F.col("__rows")).alias("pct"), F.col("__rows").alias("rows"))
    per_col = per_col.select("column", "nulls", (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("pct"), "rows")
    return per_col.unionByName(star)


def duplicate_audit(df: DataFrame, ignore: list[str], site_keys: list[str], city: str = "city") -> DataFrame:
    """Rows, rows repeating an earlier row (all columns but `ignore`, nulls equal),
    distinct cities and distinct sites. Grouping on the full row is one shuffle
    with map-side partial counts."""
    cols = [c for c in df.columns if c not in ignore]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").alias("rows"),
        F.sum(F.col("__n") - 1).alias("repeated"),
        F.count_distinct(F.col(city)).alias("distinct_cities"),
        F.count_distinct(*[F.col(k) for k in site_keys]).alias("distinct_sites"),
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (NaN is null)."""
    aggs = []
    for i, c in enumerate(cols):
        v = clean_number(F.col(c))
        aggs += [
            F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs).crossJoin(F.broadcast(quantiles(df, cols, [0.25, 0.5, 0.75])))
    rows = [
        F.struct(
            F.lit(c).alias("column"), F.lit(dict(df.dtypes)[c]).alias("dtype"), F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"q1_{i}").alias("q1"), F.col(f"q2_{i}").alias("median"), F.col(f"q3_{i}").alias("q3"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*rows)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present; null
    when fewer than two rows or a constant column (zero variance)."""
    clean = df.select(*[clean_number(F.col(c)).alias(c) for c in cols])
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            pairs.append((i, j))
            ya, yb = F.col(a), F.col(b)
            aggs += [
                F.regr_count(ya, yb).alias(f"n_{i}_{j}"), F.regr_sxy(ya, yb).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(ya, yb).alias(f"sxx_{i}_{j}"), F.regr_syy(ya, yb).alias(f"syy_{i}_{j}"),
            ]
    stats = clean.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            denom = F.sqrt(F.col(f"sxx_{lo}_{hi}") * F.col(f"syy_{lo}_{hi}"))
            r = F.when(denom > 0, F.col(f"sxy_{lo}_{hi}") / denom)
            # clamp rounding drift so |r| never exceeds 1
            r = F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"),
                                 F.col(f"n_{lo}_{hi}").alias("n")))
    return stats.select(F.inline(F.array(*rows)))


def iqr_outliers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, 1.5×IQR fences and counts strictly outside, per column."""
    clean = df.select(*[clean_number(F.col(c)).alias(c) for c in cols])
    q = quantiles(clean, cols, [0.25, 0.75])
    fences = q.select(*[x for i, _ in enumerate(cols) for x in (
        F.col(f"q1_{i}"), F.col(f"q2_{i}").alias(f"q3_{i}"),
        (F.col(f"q1_{i}") - 1.5 * (F.col(f"q2_{i}") - F.col(f"q1_{i}"))).alias(f"lo_{i}"),
        (F.col(f"q2_{i}") + 1.5 * (F.col(f"q2_{i}") - F.col(f"q1_{i}"))).alias(f"hi_{i}"))])
    counted = clean.crossJoin(F.broadcast(fences)).groupBy(*[c for c in fences.columns]).agg(
        *[x for i, c in enumerate(cols) for x in (
            F.count_if((F.col(c) < F.col(f"lo_{i}")) | (F.col(c) > F.col(f"hi_{i}"))).alias(f"out_{i}"),
            F.count(F.col(c)).alias(f"n_{i}"))])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"q1_{i}").alias("q1"), F.col(f"q3_{i}").alias("q3"),
                     F.col(f"lo_{i}").alias("low"), F.col(f"hi_{i}").alias("high"),
                     F.col(f"out_{i}").alias("outliers"), F.col(f"n_{i}").alias("values"))
            for i, c in enumerate(cols)]
    return counted.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max; bin i covers [lo_i, hi_i) and the last
    bin holds the maximum; equal values all land in bin 0. Empty bins appear."""
    v = F.col(col)
    bounds = df.agg(F.min(v).alias("__lo"), F.max(v).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    idx = F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(
        F.least(F.floor((v - F.col("__lo")) / width), F.lit(bins - 1)).cast("int"))
    counts = (df.where(v.isNotNull()).crossJoin(F.broadcast(bounds))
              .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    spine = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "__lo", "__hi").where(
        F.col("__lo").isNotNull())
    out = spine.join(counts, "bin", "left").select(
        "bin",
        (F.col("__lo") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("__hi")).otherwise(F.col("__lo") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage of each non-null value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, "count", (F.lit(100.0) * F.col("count") / F.col("__total")).alias("pct"))


def prune_columns(df: DataFrame, cols: list[str], min_filled: float = 0.5) -> DataFrame:
    """Numeric columns worth keeping: at least `min_filled` non-null and more
    than one distinct value."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = clean_number(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"f{i}"), F.count_distinct(v).alias(f"d{i}")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), (F.col(f"f{i}") / F.col("__rows")).alias("filled"),
                     F.col(f"d{i}").alias("distinct_values")) for i, c in enumerate(cols)]
    out = stats.select(F.inline(F.array(*rows)))
    return out.withColumn("kept", (F.col("filled") >= min_filled) & (F.col("distinct_values") > 1))


def rank_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows by `order` with rank 1..k. `orderBy.limit` plans a
    TakeOrderedAndProject (per-partition top k, then a merge), so only k rows
    per partition move; the rank window then runs over those k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def density_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Rows per pair of equal-width bins between each column's minimum and maximum
    (which belongs to the last bin), with the bins' lower edges; only pairs with rows.
    Both columns must be free of nulls."""
    bounds = df.agg(*[f(c).alias(f"__{name}_{k}") for k, c in (("x", x), ("y", y)) for name, f in (("lo", F.min), ("hi", F.max))])

    def bucket(c: str, k: str) -> Column:
        lo, hi = F.col(f"__lo_{k}"), F.col(f"__hi_{k}")
        return F.when(hi == lo, 0).otherwise(F.least(F.floor(bins * (F.col(c) - lo) / (hi - lo)), F.lit(bins - 1))).cast("int")

    counts = df.crossJoin(F.broadcast(bounds)).groupBy(bucket(x, "x").alias("x_bin"), bucket(y, "y").alias("y_bin"), *bounds.columns).agg(
        F.count(F.lit(1)).alias("rows"))
    edges = [(F.col(f"__lo_{k}") + F.col(f"{k}_bin") * (F.col(f"__hi_{k}") - F.col(f"__lo_{k}")) / bins).alias(f"{k}_from")
             for k in ("x", "y")]
    return counts.select("x_bin", "y_bin", *edges, "rows")


def binned_stats(df: DataFrame, col: str, edges: list[float], labels: list[str], value: str | None = None) -> DataFrame:
    """Count and mean of `value` per right-closed bin (edges[i], edges[i+1]]."""
    band = F.lit(None).cast("string")
    for i in range(len(labels) - 1, -1, -1):
        band = F.when((F.col(col) > edges[i]) & (F.col(col) <= edges[i + 1]), F.lit(labels[i])).otherwise(band)
    out = df.select(band.alias("bin"), (F.col(value) if value else F.lit(None).cast("double")).alias("__v"))
    return out.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("count"),
                                                                  F.avg("__v").alias("mean"))


def risk_overview(df: DataFrame, risk: str, driver: str, keys: list[str]) -> DataFrame:
    """Per key: rows, mean risk, rows per level (low up to 50, warning up to 80,
    critical above) and the least-squares line of risk on `driver`, null when that
    has fewer than two distinct values."""
    r, x = F.col(risk), F.col(driver)
    varies = F.min(x) < F.max(x)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(r).alias("mean_risk"), F.count_if(r <= 50).alias("low"),
        F.count_if((r > 50) & (r <= 80)).alias("warning"), F.count_if(r > 80).alias("critical"),
        F.when(varies, F.regr_slope(r, x)).alias("slope"), F.when(varies, F.regr_intercept(r, x)).alias("intercept"))
