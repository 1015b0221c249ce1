"""Tables that jobs write besides what they return."""

import math
import tempfile

import numpy as np
import pytest

from floodlens.plans import history, models, weather
from floodlens.sources.tables import read_table


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="written-") + "/out"


def test_feeds_of_each_city(spark, data_dir, out_dir):
    weather.feed_status(spark, data_dir, out_dir)
    cities = {feed: {r.city for r in read_table(spark, data_dir, f"{feed}_log").select("city").distinct().collect()} - {None} for feed in ("weather", "rain", "river")}
    rows = spark.read.parquet(f"{out_dir}/cities").collect()
    assert {r.city for r in rows} == set.union(*cities.values()) and len(rows) == len({r.city for r in rows})
    for r in rows:
        assert [r.has_weather, r.has_rain, r.has_river] == [r.city in cities[f] for f in ("weather", "rain", "river")] and r.any_active


def test_rain_audit_parts(spark, data_dir, out_dir):
    history.rain_daily_audit(spark, data_dir, out_dir)
    raw = read_table(spark, data_dir, "rain_daily").select("lat", "lon", "rain_mm").toPandas()
    r = next(r for r in spark.read.parquet(f"{out_dir}/correlations").collect() if (r.col_a, r.col_b) == ("lat", "lon"))
    assert math.isclose(r.r, np.corrcoef(raw.lat, raw.lon)[0, 1], abs_tol=1e-9)
    assert spark.read.parquet(f"{out_dir}/histogram").count() == 20 and spark.read.parquet(f"{out_dir}/describe").count() > 0


def test_scaled_rows_and_linear_errors(spark, data_dir, out_dir):
    models.standardize_features(spark, data_dir, f"{out_dir}/scaled")
    train = spark.read.parquet(f"{out_dir}/scaled/split=train").toPandas()
    used = [z for z in models.SCALED if train[z].notna().any()]
    assert len(used) >= 8 and np.allclose(train[used].mean(), 0, atol=1e-9) and np.allclose(train[used].std(ddof=0), 1)
    coefs = {(r.model, r.term): r.coefficient for r in models.rain_linear(spark, data_dir, out_dir=f"{out_dir}/errors").collect()}
    test = models.weather_model_rows(spark, data_dir).where("split = 'test'").toPandas()
    for r in spark.read.parquet(f"{out_dir}/errors").collect():
        predicted = coefs[r.model, "intercept"] + sum(test[c] * coefs[r.model, c] for c in models.WEATHER_INPUTS)
        assert math.isclose(r.mae, (test.precipitation_mm - predicted).abs().mean(), rel_tol=1e-9) and r.n == len(test)
