"""Hand-worked cases for rules, windows and small operators (rows made up for the test)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from floodlens.functions import rules
from floodlens.operators import profile, series
from floodlens.plans import live, weather
from floodlens.sources import payloads as pl


def test_rolling_partial_and_full(spark):
    df = spark.createDataFrame([(1, d, v) for d, v in enumerate([1.0, None, 2.0, 3.0, 4.0])], "s int, d int, v double")
    out = df.select("d", series.rolling_sum("v", ["s"], "d", 3, full=False).alias("p"),
                    series.rolling_sum("v", ["s"], "d", 3, full=True).alias("f")).orderBy("d").collect()
    assert [r.p for r in out] == [1, 1, 3, 5, 9]
    assert [r.f for r in out] == [None, None, None, None, 9]


def test_rain_class_bounds(spark):
    vals = [None, 5.0, 5.01, 20.0, 50.0, 50.01]
    df = spark.createDataFrame([(v,) for v in vals], "mm double")
    got = [r[0] for r in df.select(rules.rain_class("mm")).collect()]
    assert got == [None, "Light", "Moderate", "Moderate", "Heavy", "Very Heavy"]


def test_river_status_bounds(spark):
    df = spark.createDataFrame([(None,), (15.0,), (15.5,), (50.0,), (50.1,)], "x double")
    assert [r[0] for r in df.select(rules.river_status("x")).collect()] == [
        "Normal", "Normal", "Warning", "Warning", "Above Danger"]


def test_flood_presets_example(spark):
    df = spark.createDataFrame([(10.0, 60.0, 120.0, 100.0)], "r double, r3 double, r7 double, d double")
    row = df.select(*[rules.flood_label(p, F.col("r"), F.col("r3"), F.col("r7"), F.col("d")).alias(p)
                      for p in rules.FLOOD_PRESETS]).first()
    assert row.grid == 0 and row.city == 0 and row.sensitive == 1 and row.scaled == 1 and row.live == 0


def test_flood_features_example(spark):
    df = spark.createDataFrame([(50.0, 10.0, 500.0, 22.0, 71.0)], "r double, e double, d double, la double, lo double")
    f = df.select(*live.flood_feature_columns(F.col("r"), F.col("e"), F.col("d"), F.col("la"), F.col("lo"))).first()
    assert f.f1 == 125 and f.f2 == 250
    assert math.isclose(f.f3, 1.999200, abs_tol=1e-6) and math.isclose(f.f4, 0.499800, abs_tol=1e-6)
    assert math.isclose(f.f5, 0.399202, abs_tol=1e-6) and math.isclose(f.f6, 0.099800, abs_tol=1e-6)


def test_river_level_example(spark):
    # made-up readings 1..7 for one city, in time order
    rows = [(i, dt.datetime(2025, 6, 1, i), "X", float(i)) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "reading_id long, timestamp timestamp, city string, rainfall_mm double")
    assert weather.river_level_from_readings(df).first().level_m == 2.99


def test_hourly_summary_example(spark):
    body = '{"hourly": {"precipitation": [0, null, 1.5, 2.5]}}'
    df = spark.createDataFrame([(1, "hourly", 7, dt.datetime(2025, 6, 1), 200, body)],
                               "payload_id long, feed string, place_id long, fetched_at timestamp, status int, body string")
    r = pl.hourly_summary(df).first()
    assert (r.total_mm, r.max_mm, r.wet_hours, r.n_hours) == (4.0, 2.5, 2, 4)


def test_quarantine_reasons(spark):
    # made-up landed payloads: a bad status, truncated JSON, a missing object, an empty object
    rows = [(1, "current", 200, '{"current": {}}'), (2, "current", 500, '{"error": true}'),
            (3, "hourly", 200, '{"hourly": {"precipitation": [1'), (4, "places", 200, '{"version": 1}'),
            (5, "discharge", 200, '{}')]
    df = spark.createDataFrame([(i, f, 1, dt.datetime(2025, 6, 1), s, b) for i, f, s, b in rows],
                               "payload_id long, feed string, place_id long, fetched_at timestamp, status int, body string")
    got = {r.payload_id: r.reason for r in pl.quarantine(df).collect()}
    assert got == {2: "status", 3: "malformed", 4: "missing_field"}


def test_histogram_equal_values_in_bin_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = profile.histogram(df, "v", 20).orderBy("bin").collect()
    assert len(h) == 20 and h[0]["count"] == 2 and sum(r["count"] for r in h) == 2


def test_drainage_rules(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 250.0), ("c", 42.0)], "city string, rain_mm double")
    got = {r.city: r for r in live.drainage_stress_table(df).collect()}
    assert got["a"].capacity == 85 and got["a"].stress_level == "OPTIMAL"
    assert got["b"].capacity == 35 and got["b"].capacity_state == "critical" and got["b"].stress_level == "CRITICAL"
    assert got["c"].capacity == 77


def test_event_date_rules(spark):
    df = spark.createDataFrame([(2025, 2, 30), (2025, None, None)], "y int, m int, d int")
    got = [r[0] for r in df.select(rules.event_date("y", "m", "d")).collect()]
    assert got == [None, dt.date(2025, 1, 1)]


@pytest.mark.parametrize("text,expected", [("precip.2024.09.07.t000.tif", dt.date(2024, 9, 7)),
                                           ("precip_2024_02_09.t000.tif", dt.date(2024, 2, 9)),
                                           ("precip.2024.02.30.t000.tif", None), ("precip_t000_final.tif", None)])
def test_file_dates(spark, text, expected):
    from floodlens.operators.raster import file_date
    assert spark.createDataFrame([(text,)], "n string").select(file_date(F.col("n"))).first()[0] == expected
