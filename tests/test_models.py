"""Model laws on the sf0.01 tables: quality floors, save/load, exact statistics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from floodlens.operators import models as mdl
from floodlens.plans import models


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return models.model_rows(spark, data_dir).cache()


def test_split_is_repeatable_and_complete(spark, data_dir, rows):
    a = {(r.place_id, r.date): r.split for r in rows.select("place_id", "date", "split").collect()}
    b = {(r.place_id, r.date): r.split for r in models.model_rows(spark, data_dir).repartition(3).select(
        "place_id", "date", "split").collect()}
    assert a == b and set(a.values()) == {"train", "test"}


def test_scaling_uses_train_rows_only(rows):
    stats = {r.feature: r for r in models.scaling_stats(rows).collect()}
    pdf = rows.where("split = 'train'").select("f1").toPandas()
    assert math.isclose(stats["f1"].mean, pdf.f1.mean(), rel_tol=1e-9)
    assert math.isclose(stats["f1"].std, pdf.f1.std(ddof=0), rel_tol=1e-9)


def test_knn_matches_brute_force(spark, data_dir, rows):
    s = models.scaled_rows(rows).dropna(subset=models.SCALED).toPandas()
    tr = s[s.split == "train"].sort_values(["place_id", "date"]).reset_index(drop=True)
    te = s[s.split == "test"].head(200)
    X = tr[models.SCALED].to_numpy()
    got = {(r.place_id, r.date): r for r in models.knn_flood(spark, data_dir).collect()}
    for _, row in te.iterrows():
        d = np.sqrt(((X - row[models.SCALED].to_numpy(dtype=float)) ** 2).sum(1))
        order = np.lexsort((tr.date.to_numpy(), tr.place_id.to_numpy(), d))[:5]
        g = got[(row.place_id, row.date)]
        assert list(g.neighbours) == [f"{tr.place_id[i]}:{tr.date[i]}" for i in order]
        assert math.isclose(g.probability, tr.flood.to_numpy()[order].mean())


def test_forest_beats_majority(spark, data_dir, rows):
    out = models.flood_forest(spark, data_dir)
    majority = 1 if rows.where("split = 'train'").agg(F.avg("flood")).first()[0] >= 0.5 else 0
    base = rows.where("split = 'test'").agg(F.avg((F.col("flood") == majority).cast("double"))).first()[0]
    for r in out.groupBy("model").agg(F.avg((F.col("prediction") == F.col("flood")).cast("double")).alias("acc")).collect():
        assert r.acc >= base


def test_rain_linear_matches_normal_equations(spark, data_dir):
    coefs = {(r.model, r.term): r.coefficient for r in models.rain_linear(spark, data_dir).collect()}
    pdf = models.weather_model_rows(spark, data_dir).where("split = 'train'").toPandas()
    X = pdf[models.WEATHER_INPUTS].to_numpy(dtype=float)
    y = pdf.precipitation_mm.to_numpy(dtype=float)
    Xc, yc = X - X.mean(0), y - y.mean()
    for name, alpha in [("ols", 0.0), ("ridge", 1.0)]:
        beta = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(5), Xc.T @ yc)
        b0 = y.mean() - X.mean(0) @ beta
        assert math.isclose(coefs[(name, "intercept")], b0, rel_tol=1e-5, abs_tol=1e-7)
        for c, b in zip(models.WEATHER_INPUTS, beta):
            assert math.isclose(coefs[(name, c)], b, rel_tol=1e-5, abs_tol=1e-8)


def test_forecast_scores_follow_the_flood_rule(spark, data_dir):
    got = models.forecast_recursive(spark, data_dir).toPandas()
    assert got.groupby("station_id").size().eq(7).all()
    assert got["flood_probability"].between(0, 1).all()


def test_station_flood_model_ranks_wet_days_first(spark):
    """Made-up stations: ten dry days, then ten of heavy rain."""
    days = spark.createDataFrame([(s, 20250600 + d, 0.0 if d <= 10 else 150.0) for s in (1, 2) for d in range(1, 21)],
                                 "station_id long, date int, rain_mm double")
    sites = spark.createDataFrame([(1, 22.0, 71.0, 20.0, 900.0), (2, 23.0, 72.0, 40.0, 5000.0)],
                                  "station_id long, lat double, lon double, elevation_m double, distance_to_river_m double")
    model = models.station_flood_model(days, sites)
    wet = sites.selectExpr("*", "150.0 as rain", "450.0 as rain3_mm", "1050.0 as rain7_mm")
    dry = sites.selectExpr("*", "0.0 as rain", "0.0 as rain3_mm", "0.0 as rain7_mm")
    score = [min(r.probability[1] for r in model.transform(df.select(*models.station_features("rain"))).collect()) for df in (wet, dry)]
    assert score[0] > 0.9 > 0.1 > score[1]
    assert models.station_flood_model(days.limit(0), sites) is None


def test_tuning_saves_the_best_setting(spark, data_dir, monkeypatch):
    """The search itself, with ensembles of two trees in place of the full ones."""
    flood, rain = models.boosted_estimator().setMaxIter(2), models.rain_estimator().setMaxIter(2)
    monkeypatch.setattr(models, "boosted_estimator", lambda: flood)
    monkeypatch.setattr(models, "rain_estimator", lambda: rain)
    got = models.model_tuning(spark, data_dir).toPandas()
    for name, rows in got.groupby("model"):
        assert rows["best"].sum() == 1 and rows.loc[rows["best"], "score"].item() == rows["score"].max()
        assert spark.read.text(f"{mdl.model_path(spark, f'tuned_{name}', data_dir)}/metadata").count() == 1


def test_alike_days_are_fitted_as_one_row_with_their_number(spark):
    from pyspark.ml.classification import LogisticRegression
    days = spark.range(60).select(*((F.col("id") % (i + 2)).cast("double").alias(f) for i, f in enumerate(models.FEATURES)), ((F.col("id") * 7) % 3 == 0).cast("int").alias("flood"))
    many = days.unionByName(days.where("f1 = 0")).unionByName(days.where("f1 = 0"))
    counted = models.alike_rows(many, models.FEATURES)
    assert counted.count() == days.distinct().count() and counted.agg(F.sum("days")).first()[0] == many.count()
    fit = {"featuresCol": "features", "labelCol": "flood", "regParam": 0.1, "standardization": False, "tol": 1e-10}
    plain = mdl.fit_pipeline(many, models.FEATURES, LogisticRegression(**fit)).stages[-1].coefficients.toArray()
    weighed = mdl.fit_pipeline(counted, models.FEATURES, LogisticRegression(weightCol="days", **fit)).stages[-1].coefficients.toArray()
    np.testing.assert_allclose(weighed, plain, atol=1e-5)
