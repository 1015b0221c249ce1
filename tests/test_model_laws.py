"""Quality laws of the fitted models. Boosting runs with fewer trees than in use: each tree
costs the same time on any table."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from floodlens.plans import live, models
from floodlens.plans.places import located_places
from floodlens.sources.tables import read_table


@pytest.fixture(scope="module", autouse=True)
def fewer_trees():
    flood, rain = models.boosted_estimator().setMaxIter(40), models.rain_estimator().setMaxIter(40)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "boosted_estimator", lambda: flood)
        patch.setattr(models, "rain_estimator", lambda: rain)
        yield


def test_rain_trees_rank_rainy_readings_first(spark, data_dir):
    mean = models.weather_model_rows(spark, data_dir).where("split = 'train'").agg(F.avg("precipitation_mm")).first()[0]
    out = models.rain_boosted(spark, data_dir).toPandas()
    for _, rows in out.groupby("with_month"):
        assert rows.prediction.min() >= 0
        assert (rows.actual - rows.prediction).abs().median() < (rows.actual - mean).abs().median()
        wet, dry = (rows.prediction[rows.actual > 0].to_numpy(), np.sort(rows.prediction[rows.actual == 0].to_numpy()))
        higher = (np.searchsorted(dry, wet, "left") + np.searchsorted(dry, wet, "right")) / 2 / len(dry)
        assert higher.mean() >= 0.7


def test_seasonal_model_beats_monthly_means(spark, data_dir):
    rows = models.seasonal_rows(spark, data_dir)
    means = rows.where("split = 'train'").groupBy("month").agg(F.avg("rain_mm").alias("plain"))
    out = models.seasonal_rain_model(spark, data_dir).join(rows.select("station_id", "date", "month"), ["station_id", "date"]).join(means, "month")
    r = out.agg(F.avg(F.abs(F.col("actual") - F.col("prediction"))), F.avg(F.abs(F.col("actual") - F.col("plain"))), F.min("prediction")).first()
    assert r[0] < r[1] and r[2] >= 0
    places = located_places(spark, data_dir).count()
    july, january = (models.forecast_calendar(spark, data_dir, *days).agg(F.count("*"), F.avg("forecast_mm")).first()
                     for days in (("2026-07-01", "2026-07-10"), ("2026-01-01", "2026-01-10")))
    assert july[0] == january[0] == 10 * places and july[1] > january[1] >= 0


def test_live_scores_follow_the_model(spark, data_dir):
    scored = {r.city: r for r in models.flood_scoring(spark, data_dir).collect()}
    features = live.features_from_prepared(live.prepare_flood_inputs(live.current_snapshot(spark, data_dir)))
    own = models.boosted_model(spark, data_dir).transform(features).collect()
    assert scored.keys() == {r.city for r in own}
    for r in own:
        p = scored[r.city].probability
        assert p == pytest.approx(r.probability[1], abs=5.1e-4)
        level = "CRITICAL" if p > 0.8 else "WARNING" if p > 0.6 else "WATCH" if p > 0.3 else "SAFE"
        assert (scored[r.city].alert_level, scored[r.city].recipients) == (level, "responders" if p > 0.6 else "monitoring")
    two = models.two_stage_scoring(spark, data_dir).collect()
    assert {r.city for r in two} == scored.keys() and all(r.predicted_rain_mm >= 0 and 0 <= r.probability <= 1 for r in two)
    # Population per state of all cities above a low threshold.
    want, named = defaultdict(int), {r.city.strip().lower(): r for r in scored.values() if r.probability > 0.001}
    for p in read_table(spark, data_dir, "places").collect():
        if p.city.strip().lower() in named:
            want[p.state] += p.population or 0
    risk = models.population_at_risk(spark, data_dir, 0.001).collect()
    assert {r.state: r.population for r in risk} == want and [r.population for r in risk] == sorted(want.values(), reverse=True)
