"""Write steps: reruns leave the same tables, stored rows win, no inserts."""

import os
import tempfile

import pytest
from floodlens.plans import cityflood, history, live


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_city_flood_table_rerun_is_stable(spark, data_dir):
    root = tempfile.mkdtemp(prefix="cft-")
    table = os.path.join(root, "table")
    first = cityflood.update_city_flood_table(spark, data_dir, table, os.path.join(root, "stage1"))
    n1 = first.count()
    second = cityflood.update_city_flood_table(spark, data_dir, table, os.path.join(root, "stage2"))
    cols = ["place_id", "date", "rain_mm", "flood"]
    assert second.count() == n1 == cityflood.city_flood_table(spark, data_dir).count()
    assert _sorted(second, cols) == _sorted(cityflood.city_flood_table(spark, data_dir), cols)


def test_stored_row_wins(spark):
    stored = spark.createDataFrame([(1, "2025-06-01", 5.0)], "place_id int, date string, rain_mm double")
    new = spark.createDataFrame([(1, "2025-06-01", 9.0), (2, "2025-06-01", 1.0)], "place_id int, date string, rain_mm double")
    got = _sorted(cityflood.merge_into_stored(new, stored, ["place_id", "date"]), ["place_id", "rain_mm"])
    assert got == [(1, 5.0), (2, 1.0)]


def test_merged_history_rewrite_is_stable(spark, data_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "merged")
    merged = history.merged_history(spark, data_dir)
    history.write_merged_history(merged, path)
    history.write_merged_history(merged, path)
    back = spark.read.parquet(path)
    assert back.count() == merged.count()
    assert set(c.name for c in back.schema) >= {"year", "station_id", "date"}


def test_snapshots_join_the_history_with_their_time(spark, data_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "history")
    cities = live.live_snapshot(spark, data_dir, path).count()
    live.live_snapshot(spark, data_dir, path)
    times = [r["count"] for r in spark.read.parquet(path).groupBy("snapshot_time").count().collect()]
    assert times == [cities, cities]


def test_only_valid_rain_enters_the_history(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="rain-"), "run")
    bad = history.rain_daily_quarantine(spark, odd_dir, out)
    raw = spark.read.parquet(os.path.join(odd_dir, "rain_daily*"))
    kept = spark.read.parquet(f"{out}/history")
    assert bad.count() == raw.where(history.quarantine_reason().isNotNull()).count() > 0
    assert kept.where(history.quarantine_reason().isNotNull()).count() == 0
    assert kept.count() == raw.where(history.quarantine_reason().isNull()).select("station_id", "date").distinct().count()
