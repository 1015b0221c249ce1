"""Small operators on made-up rows."""

import math

from pyspark.sql import functions as F

from floodlens.operators import geometry, profile, series
from floodlens.sources import tables


def test_bins_trend_and_overview(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 21.0), (20.0, 41.0), (100.0, 90.0)], "x double, y double")
    b = {r.bin: r["count"] for r in profile.binned_stats(df, "x", [-1, 20, 100, 1000], ["Lowland", "Midland", "Highland"]).collect()}
    assert b == {"Lowland": 3, "Midland": 1}
    o = {r.low_land: r for r in profile.risk_overview(df.withColumn("low_land", F.col("x") <= 20), "y", "x", ["low_land"]).collect()}
    assert (o[True].rows, o[True].low, o[True].warning, o[True].critical) == (3, 3, 0, 0)
    assert math.isclose(o[True].slope, 2.0) and math.isclose(o[True].intercept, 1.0)
    assert o[False].critical == 1 and o[False].slope is None
    g = {(r.x_bin, r.y_bin): (r.rows, r.x_from, r.y_from) for r in profile.density_grid(df, "x", "y", 2).collect()}
    assert g == {(0, 0): (3, 0.0, 1.0), (1, 1): (1, 50.0, 45.5)}


def test_regular_grid(spark):
    g = geometry.regular_grid(spark, 6.0, 37.0, 68.0, 97.0, 2.0)
    assert g.count() == 16 * 15 and g.agg(F.max("lat"), F.max("lon")).first() == (36.0, 96.0)


def test_read_csv_missing_path_is_empty(spark):
    df = tables.read_csv(spark, "/nonexistent/folder/x.csv", "a int, b string")
    assert df.count() == 0 and df.columns == ["a", "b"]


def test_quantiles_equal_sorted_interpolation(spark):
    """Ties, nulls, NaN and a column without values, against numpy."""
    import numpy as np

    from floodlens.operators import profile

    rng = np.random.default_rng(3)
    a = [float(x) for x in rng.normal(size=400)] + [0.0] * 600
    b = [float(x) for x in rng.integers(0, 7, 999)] + [float("nan")]
    df = spark.createDataFrame([(x, y, None) for x, y in zip(a, b)], "a double, b double, c double")
    at = [0.0, 0.1, 0.25, 0.5, 0.95, 1.0]
    got = profile.quantiles(df, ["a", "b", "c"], at).first()
    for k, q in enumerate(at, 1):
        assert abs(got[f"q{k}_0"] - np.quantile(a, q)) < 1e-12
        assert abs(got[f"q{k}_1"] - np.quantile(b[:-1], q)) < 1e-12
        assert got[f"q{k}_2"] is None
