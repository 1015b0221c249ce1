"""Stored tables survive stops and read errors; models follow their data; dates and sums have no gaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodlens.operators.models import model_path
from floodlens.plans import history
from floodlens.sources import sinks


def test_a_stop_while_replacing_loses_no_row(spark, tmp_path, monkeypatch):
    path, staging = str(tmp_path / "t"), str(tmp_path / "s")
    assert sinks.stored_table(spark, path) is None
    sinks.replace_table(spark.range(5), path, staging)
    real = sinks.rename

    def stop(spark, old, new):
        if new == path:
            raise KeyboardInterrupt
        real(spark, old, new)

    monkeypatch.setattr(sinks, "rename", stop)
    with pytest.raises(KeyboardInterrupt):
        sinks.replace_table(spark.range(9), path, staging)
    monkeypatch.setattr(sinks, "rename", real)
    assert sinks.stored_table(spark, path).count() == 5
    sinks.replace_table(sinks.stored_table(spark, path).union(spark.range(1)), path, staging)
    assert sinks.stored_table(spark, path).count() == 6


def test_a_read_error_is_no_missing_table(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        sinks.stored_table(spark, str(tmp_path / "t")).count()


def test_changed_input_asks_for_a_new_model(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "a.parquet"))
    first = model_path(spark, "m", str(tmp_path))
    assert model_path(spark, "m", str(tmp_path)) == first
    spark.range(4).write.mode("append").parquet(str(tmp_path / "a.parquet"))
    assert model_path(spark, "m", str(tmp_path)) != first


def test_analog_days_come_from_the_same_date(spark, data_dir):
    rain = history.merged_history(spark, data_dir).select("station_id", F.col("date").alias("base"), F.col("rain_mm").alias("want"))
    found = history.analog_series(spark, data_dir).where("source = 'analog'")
    base = F.concat(F.lit("2024"), F.date_format("date", "MMdd")).cast("int")
    both = found.withColumn("base", base).join(rain, ["station_id", "base"], "left")
    assert both.count() > 100 and both.where("want is null or want <> rain_mm").isEmpty()
