"""Jobs whose memory must not grow with the tables (rows made up for the test)."""

import datetime as dt

import pytest

from floodlens.operators import series
from floodlens.plans import history, models, weather


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_of_periods_are_not_broadcast(spark, tmp_path):
    start = dt.datetime(2025, 7, 1)
    spark.createDataFrame([("archive", "Meghpur", 12.0, start, start + dt.timedelta(hours=6))],
                          "source string, city string, rainfall_mm double, period_start timestamp, period_end timestamp").write.parquet(f"{tmp_path}/rain_log.parquet")
    spark.createDataFrame([(i, "Meghpur", start + dt.timedelta(hours=i), 1.0, 80.0) for i in range(8)],
                          "reading_id long, city string, timestamp timestamp, precipitation_mm double, humidity_percent double").write.parquet(f"{tmp_path}/weather_log.parquet")
    found = weather.feed_agreement(spark, str(tmp_path))
    assert "Broadcast" not in plan(found)
    assert [(r.city, r.pairs, r.satellite_mm_h, r.ground_mm_h) for r in found.collect()] == [("Meghpur", 1, 2.0, 1.0)]


def test_missing_days_need_no_join(spark):
    days = [(1, 3), (1, 1), (1, 3), (1, 7), (2, 5), (2, 6), (3, None), (3, 9)]
    df = spark.createDataFrame([(s, d and dt.date(2025, 7, d)) for s, d in days], "s int, d date")
    found = series.missing_days(df, "s", "d")
    assert "Join" not in plan(found)
    assert sorted((r.s, r.date.day, r.missing_days) for r in found.collect()) == [(1, 2, 4), (1, 4, 4), (1, 5, 4), (1, 6, 4)]


def test_longer_history_gets_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(history, "STATION_ROWS", 10)
    at = dt.datetime(2025, 7, 1)
    rain = spark.createDataFrame([(i % 20, 20250701 + i // 20, "Meghpur", 22.0, 71.0, 1.0, "archive", at) for i in range(400)],
                                 "station_id long, date int, city string, lat double, lon double, rain_mm double, source string, fetched_at timestamp")
    merged = history.merge_history(rain)
    assert merged.rdd.getNumPartitions() == 41 and merged.count() == 400


def test_days_alike_are_fitted_once_with_their_number(spark):
    days = [("train", 0.0)] * 9 + [("train", 4.0), ("test", 0.0)]
    rows = spark.createDataFrame([(s, r, *[1.0] * len(models.SEASONAL_FEATURES)) for s, r in days], ["split", "rain_mm", *models.SEASONAL_FEATURES])
    assert sorted((r.rain_mm, r.days) for r in models.counted_days(rows).collect()) == [(0.0, 9.0), (4.0, 1.0)]


@pytest.mark.parametrize("job", ["flood_svm", "flood_mlp"])
def test_model_rows_are_made_once_for_all_steps(spark, monkeypatch, tmp_path, job):
    made = spark.sparkContext.accumulator(0)

    def row(i):
        made.add(1)
        return (i, dt.date(2025, 7, 1), 2025, i % 2, *[float(i % 2 + i % 3 * f) for f in range(10)], "test" if i > 50 else "train")

    schema = "place_id long, date date, year int, flood int, " + ", ".join(f"{f} double" for f in models.FEATURES) + ", split string"
    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(60), 2).map(row), schema)
    monkeypatch.setattr(models, "model_rows", lambda *_: rows)
    assert getattr(models, job)(spark, str(tmp_path)).count() == 9
    assert made.value <= 2 * 60  # a checkpoint computes its rows twice
