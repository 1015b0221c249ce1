"""Flood and rain models: training rows, MLlib fits, scoring and forecasts.

Fitting runs on Spark (MLlib estimators, or exact aggregates where a model is
a set of statistics); only coefficients and per-column statistics ever reach
the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.functions.hashing import unit_draw
from floodlens.functions.rules import alert_level, alert_recipients, cyclic, flood_label, river_status
from floodlens.operators import clean, metrics, nearest
from floodlens.operators import models as mdl
from floodlens.operators.boosting import fit_boosted
from floodlens.operators.neighbours import nearest_rows
from floodlens.plans import cityflood, history, live, places, weather
from floodlens.session import checkpoint_dir, output_dir
from floodlens.sources.tables import read_table

FEATURES = [f"f{i}" for i in range(1, 11)]
SCALED = [f"z{i}" for i in range(1, 11)]
WEATHER_INPUTS = ["temperature_c", "humidity_percent", "surface_pressure", "wind_speed_kmh", "cloud_cover_percent"]
SEED = 42


# ---------------------------------------------------------------- model rows

def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """City flood table rows with place coordinates, nearest terrain (defaults
    50 m and 50 km), the ten engineered features and the train/test split."""
    t = cityflood.city_flood_frame(spark, data_dir)
    pl = places.located_places(spark, data_dir).select("place_id", "lat", "lon")
    terr = places.nearest_terrain_frame(pl, read_table(spark, data_dir, "terrain_points")).select(
        "place_id", "lat", "lon", *live.terrain_defaults())
    rows = t.join(terr, "place_id")
    feats = live.flood_feature_columns(F.col("rain_mm"), F.col("elevation_m"), F.col("distance_to_river_m"),
                                       F.col("lat"), F.col("lon"), F.col("rain3_mm"), F.col("rain7_mm"))
    return rows.select("place_id", "date", "year", "flood", *feats, cityflood.split_column(SEED).alias("split"))


def scaling_stats(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each feature over train rows."""
    tr = rows.where(F.col("split") == "train")
    stats = tr.agg(*[x for f in FEATURES for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))])
    return stats.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                                                    F.col(f"s_{f}").alias("std")) for f in FEATURES])))


def standardize_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """z-score statistics of the ten flood features from training rows only. The scaled
    rows are written to `out_dir`, a folder per split (by default in a new folder in the
    checkpoint folder)."""
    rows = model_rows(spark, data_dir)
    scaled_rows(rows).write.partitionBy("split").parquet(output_dir(spark, "scaled", out_dir))
    return scaling_stats(rows)


def scaled_rows(rows: DataFrame) -> DataFrame:
    """Rows with z1–z10 = (f − train mean)/train population std, null when std is 0."""
    tr = rows.where(F.col("split") == "train")
    stats = tr.agg(*[x for f in FEATURES for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))])
    j = rows.crossJoin(F.broadcast(stats))
    z = [F.when(F.col(f"s_{f}") != 0, (F.col(f) - F.col(f"m_{f}")) / F.col(f"s_{f}")).alias(f"z{i + 1}")
         for i, f in enumerate(FEATURES)]
    return j.select(*rows.columns, *z)


def _scored(df: DataFrame, prob: F.Column) -> DataFrame:
    return df.select("place_id", "date", "flood", prob.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0))


# ---------------------------------------------------------------- classifiers

def alike_rows(rows: DataFrame, features: list[str]) -> DataFrame:
    """Flood training rows, written once; those alike in all features and the label (a
    place's dry days) are one row with their number in `days`, which weighs the same in a fit."""
    checkpoint_dir(rows.sparkSession)
    return rows.groupBy(*features, "flood").agg(F.count("*").cast("double").alias("days")).checkpoint()


def fit_logistic(rows: DataFrame) -> tuple:
    s = scaled_rows(rows).dropna(subset=SCALED)
    tr = alike_rows(s.where(F.col("split") == "train"), SCALED)
    counts = {r["flood"]: r["n"] for r in tr.groupBy("flood").agg(F.sum("days").alias("n")).collect()}
    n = sum(counts.values())
    w = F.lit(0.0)
    for label, c in counts.items():
        w = F.when(F.col("flood") == label, F.lit(n / (2.0 * c))).otherwise(w)
    tr = tr.withColumn("weight", w * F.col("days"))
    lr = LogisticRegression(featuresCol="features", labelCol="flood", weightCol="weight", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-8)
    return mdl.fit_pipeline(tr, SCALED, lr), s


def flood_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic regression (C = 1) on scaled features; test rows scored."""
    checkpoint_dir(spark)
    model, s = fit_logistic(model_rows(spark, data_dir).checkpoint())
    model.write().overwrite().save(mdl.model_path(spark, "flood_logistic", data_dir))
    out = model.transform(s.where(F.col("split") == "test"))
    return _scored(out, mdl.positive_probability(out))


def boosted_estimator() -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="flood", maxIter=500, maxDepth=6, stepSize=0.05,
                         subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED)


def boosted_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """The saved boosted flood model (fitted once per input folder)."""
    rows = rows if rows is not None else model_rows(spark, data_dir)
    path = mdl.model_path(spark, "flood_boosted", data_dir, mdl.estimator_spec(boosted_estimator(), FEATURES, "train"))
    train = rows.where(F.col("split") == "train")
    return mdl.load_or_fit(spark, path, lambda: fit_boosted(train, FEATURES, boosted_estimator()))


def flood_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (500 × depth 6, rate 0.05, 0.8 sampling) on the
    engineered features; test rows scored."""
    rows = model_rows(spark, data_dir)
    out = boosted_model(spark, data_dir, rows).transform(rows.where(F.col("split") == "test"))
    return _scored(out, mdl.positive_probability(out))


def flood_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest of 100 trees and a single tree (depth ≤ 30); test rows scored by each."""
    rows = model_rows(spark, data_dir)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    outs = []
    for name, est in [("forest", RandomForestClassifier(featuresCol="features", labelCol="flood", numTrees=100,
                                                         maxDepth=30, seed=SEED)),
                      ("tree", DecisionTreeClassifier(featuresCol="features", labelCol="flood", maxDepth=30, seed=SEED))]:
        m = mdl.fit_pipeline(train, FEATURES, est)
        m.write().overwrite().save(mdl.model_path(spark, f"flood_{name}", data_dir))
        o = m.transform(test)
        outs.append(_scored(o, mdl.positive_probability(o)).withColumn("model", F.lit(name)))
    return outs[0].unionByName(outs[1]).select("model", "place_id", "date", "flood", "probability", "prediction")


def naive_bayes_params(rows: DataFrame) -> DataFrame:
    """Gaussian naive Bayes from exact aggregates over train rows: class prior,
    per-class mean and population variance plus 1e-9 × the largest feature
    variance over all train rows."""
    tr = rows.where(F.col("split") == "train").dropna(subset=FEATURES)
    eps = tr.agg(F.greatest(*[F.var_pop(f) for f in FEATURES]).alias("__v")).select((F.col("__v") * 1e-9).alias("__eps"))
    per = tr.groupBy(F.col("flood").alias("label")).agg(
        F.count(F.lit(1)).alias("__n"), *[x for f in FEATURES for x in (F.avg(f).alias(f"m_{f}"), F.var_pop(f).alias(f"v_{f}"))])
    per = per.withColumn("prior", F.col("__n") / F.sum("__n").over(Window.partitionBy()))
    long = per.crossJoin(F.broadcast(eps)).select("label", "prior", "__eps", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"v_{f}").alias("v")) for f in FEATURES])))
    return long.select(F.col("label").cast("int").alias("label"), "feature", "prior", "mean",
                       (F.col("v") + F.col("__eps")).alias("variance"))


def flood_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes flood model: priors and per-class means and variances."""
    return naive_bayes_params(model_rows(spark, data_dir))


def naive_bayes_scores(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Test rows scored by the Gaussian naive Bayes parameters (log-space)."""
    test = rows.where(F.col("split") == "test").dropna(subset=FEATURES)
    long = test.select("place_id", "date", "flood", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in FEATURES])))
    ll = long.join(F.broadcast(params), "feature").groupBy("place_id", "date", "flood", "label", "prior").agg(
        F.sum(-0.5 * F.log(2 * math.pi * F.col("variance")) - F.pow(F.col("x") - F.col("mean"), 2) / (2 * F.col("variance"))).alias("__ll"))
    ll = ll.withColumn("__lp", F.log("prior") + F.col("__ll"))
    wide = ll.groupBy("place_id", "date", "flood").agg(
        F.max(F.when(F.col("label") == 1, F.col("__lp"))).alias("l1"), F.max(F.when(F.col("label") == 0, F.col("__lp"))).alias("l0"))
    prob = F.when(F.col("l1").isNull(), 0.0).when(F.col("l0").isNull(), 1.0).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("l0") - F.col("l1"))))
    return _scored(wide, prob)


def flood_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (hinge, C = 1) on scaled features with a logistic (Platt)
    calibration of the margin fitted on train rows; test rows scored."""
    checkpoint_dir(spark)
    s = scaled_rows(model_rows(spark, data_dir).checkpoint()).dropna(subset=SCALED)
    tr = alike_rows(s.where(F.col("split") == "train"), SCALED)
    n = tr.agg(F.sum("days")).first()[0]
    svm = mdl.fit_pipeline(tr, SCALED, LinearSVC(featuresCol="features", labelCol="flood", weightCol="days", regParam=1.0 / n, maxIter=200,
                                                 standardization=False))
    def margin(df: DataFrame) -> DataFrame:
        return svm.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])

    cal = mdl.fit_pipeline(margin(tr).drop("features", "rawPrediction", "prediction"), ["margin"],
                           LogisticRegression(featuresCol="cal", labelCol="flood", weightCol="days", regParam=0.0), "cal")
    out = cal.transform(margin(s.where(F.col("split") == "test")).drop("features", "rawPrediction", "prediction"))
    return _scored(out, mdl.positive_probability(out))


# ---------------------------------------------------------------- nearest neighbours

def knn_flood(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each test row classified by a vote of its k nearest training rows on scaled features."""
    checkpoint_dir(spark)
    s = scaled_rows(model_rows(spark, data_dir).checkpoint()).dropna(subset=SCALED)
    found = nearest_rows(s.where(F.col("split") == "train"), s.where(F.col("split") == "test"), ["place_id", "date"], SCALED, ["flood"], k)
    floods = F.aggregate("neighbours", F.lit(0.0), lambda total, n: total + n["row"]["flood"])
    names = F.transform("neighbours", lambda n: F.concat(n["row"]["place_id"].cast("string"), F.lit(":"), F.date_format(n["row"]["date"], "yyyy-MM-dd")))
    rows = found.select("place_id", "date", (floods / F.size("neighbours")).alias("probability"), names.alias("neighbours"))
    return rows.select("place_id", "date", "probability", F.when(F.col("probability") >= 0.5, 1).otherwise(0).alias("prediction"), "neighbours")


# ---------------------------------------------------------------- network

def flood_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward classifier (10 → 128 → 64 → 2, sigmoid hidden units) on
    scaled features, then a 5-iteration warm-start update on the latest year's
    rows; weights are saved before and after. Test rows scored by the update."""
    checkpoint_dir(spark)
    s = scaled_rows(model_rows(spark, data_dir).checkpoint()).dropna(subset=SCALED)
    tr = s.where(F.col("split") == "train")
    layers = [10, 128, 64, 2]
    first = mdl.fit_pipeline(tr, SCALED, MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="flood", layers=layers, seed=SEED, maxIter=100))
    first.write().overwrite().save(mdl.model_path(spark, "flood_mlp_initial", data_dir))
    latest = tr.agg(F.max("year")).first()[0]
    recent = tr.where(F.col("year") == latest)
    updated = mdl.fit_pipeline(recent, SCALED, MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="flood", layers=layers, seed=SEED, maxIter=5,
        initialWeights=first.stages[-1].weights))
    updated.write().overwrite().save(mdl.model_path(spark, "flood_mlp_updated", data_dir))
    out = updated.transform(s.where(F.col("split") == "test"))
    return _scored(out, mdl.positive_probability(out))


# ---------------------------------------------------------------- importance

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by boosted-tree importance and by absolute scaled logistic coefficient."""
    checkpoint_dir(spark)
    rows = model_rows(spark, data_dir).checkpoint()
    gbt = boosted_model(spark, data_dir, rows).stages[-1].featureImportances.toArray()
    lr, _ = fit_logistic(rows)
    coef = np.abs(lr.stages[-1].coefficients.toArray())
    recs = []
    for model, vals in [("boosted", gbt), ("logistic", coef)]:
        order = sorted(range(10), key=lambda i: (-float(vals[i]), i))
        for rank, i in enumerate(order, 1):
            recs.append((model, FEATURES[i], float(vals[i]), rank))
    return spark.createDataFrame(recs, "model string, feature string, importance double, rank int")


# ---------------------------------------------------------------- rain models

def weather_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    w = read_table(spark, data_dir, "weather_log")
    ok = F.lit(True)
    for c in ["precipitation_mm"] + WEATHER_INPUTS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return w.where(ok).select("reading_id", "timestamp", "precipitation_mm", *WEATHER_INPUTS,
                              F.when(unit_draw("reading_id", seed=SEED) < 0.2, "test").otherwise("train").alias("split"))


def least_squares(df: DataFrame, features: list[str], label: str, alphas: dict[str, float]) -> list[tuple]:
    """Least squares with an unpenalised intercept and ridge penalty α·Σβ²,
    solved from the centred normal equations. One distributed aggregate
    gathers n, the sums and the cross-products; only that small matrix
    reaches the driver."""
    cols = features + [label]
    # covar_pop merges partial moments stably (no large raw sums to cancel)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}__{b}") for i, a in enumerate(cols) for b in cols[i:]]
    r = df.agg(*aggs).first()
    n = r["n"]
    mean = np.array([r[f"m_{c}"] for c in cols])
    k = len(cols)
    cov = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c_{a}__{cols[j]}"] * n
    xx, xy = cov[:-1, :-1], cov[:-1, -1]
    out = []
    for name, alpha in alphas.items():
        beta = np.linalg.solve(xx + alpha * np.eye(len(features)), xy)
        b0 = mean[-1] - mean[:-1] @ beta
        out.append((name, "intercept", float(b0)))
        out += [(name, c, float(v)) for c, v in zip(features, beta)]
    return out


def rain_linear(spark: SparkSession, data_dir: str, alpha: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Least-squares and ridge (α = 1) fits of precipitation on the five weather
    measures, unscaled, intercept unpenalised: one row per model and term. Their errors on
    the test rows are written to `out_dir` (by default a new folder in the checkpoint folder)."""
    rows = weather_model_rows(spark, data_dir)
    recs = least_squares(rows.where(F.col("split") == "train"), WEATHER_INPUTS, "precipitation_mm", {"ols": 0.0, "ridge": alpha})
    coefs = spark.createDataFrame(recs, "model string, term string, coefficient double")
    linear_metrics(rows.where(F.col("split") == "test"), coefs).write.parquet(output_dir(spark, "rain-linear", out_dir))
    return coefs


def linear_metrics(test: DataFrame, coefs: DataFrame) -> DataFrame:
    """Regression metrics of each linear rain model on the given rows."""
    wide = coefs.groupBy("model").pivot("term", ["intercept"] + WEATHER_INPUTS).agg(F.first("coefficient"))
    test = test.crossJoin(F.broadcast(wide.select("model", *[F.col(c).alias(f"b_{c}") for c in ["intercept"] + WEATHER_INPUTS])))
    pred = F.col("b_intercept") + sum((F.col(c) * F.col(f"b_{c}") for c in WEATHER_INPUTS), F.lit(0.0))
    return metrics.regression_metrics(test.withColumn("prediction", pred), "precipitation_mm", "prediction", ["model"])


def rain_estimator() -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="precipitation_mm", maxIter=300, maxDepth=6, stepSize=0.05,
                        seed=SEED)


def rain_boosted_model(spark: SparkSession, data_dir: str, with_month: bool):
    rows = weather_model_rows(spark, data_dir)
    feats = WEATHER_INPUTS + (["month"] if with_month else [])
    if with_month:
        rows = rows.where(F.col("timestamp").isNotNull()).withColumn("month", F.month("timestamp").cast("double"))
    est = rain_estimator()
    path = mdl.model_path(spark, f"rain_boosted_{'month' if with_month else 'plain'}", data_dir,
                          mdl.estimator_spec(est, feats, "train"))
    train = rows.where(F.col("split") == "train")
    model = mdl.load_or_fit(spark, path, lambda: fit_boosted(train, feats, est))
    return model, rows


def rain_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree rain predictions (300 × depth 6) from the five weather
    measures, without and with the month; test rows, floored at 0. Boosting is a
    long chain of short jobs, so both models are fitted side by side."""
    outs = []
    fit = inheritable_thread_target(spark)(lambda with_month: rain_boosted_model(spark, data_dir, with_month))
    with ThreadPoolExecutor(2) as pool:
        fitted = list(pool.map(fit, (False, True)))
    for with_month, (model, rows) in zip((False, True), fitted):
        o = model.transform(rows.where(F.col("split") == "test"))
        outs.append(o.select(F.lit(with_month).alias("with_month"), "reading_id",
                             F.col("precipitation_mm").alias("actual"),
                             F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction")))
    return outs[0].unionByName(outs[1])


SEASONAL_FEATURES = ["doy_sin", "doy_cos", "month_sin", "month_cos", "month", "lat", "lon"]


def seasonal_inputs(date_col: F.Column, lat: F.Column, lon: F.Column) -> list:
    ds, dc = cyclic(F.dayofyear(date_col), 365.25)
    ms, mc = cyclic(F.month(date_col), 12.0)
    return [ds.alias("doy_sin"), dc.alias("doy_cos"), ms.alias("month_sin"), mc.alias("month_cos"),
            F.month(date_col).cast("double").alias("month"), lat.alias("lat"), lon.alias("lon")]


def seasonal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    m = history.merged_history(spark, data_dir).where(F.col("rain_mm").isNotNull())
    d = F.to_date(F.col("date").cast("string"), "yyyyMMdd")
    return m.select("station_id", "date", "rain_mm", *seasonal_inputs(d, F.col("lat"), F.col("lon")),
                    F.when(unit_draw("station_id", "date", seed=SEED) < 0.2, "test").otherwise("train").alias("split"))


def counted_days(rows: DataFrame) -> DataFrame:
    """Training days of the seasonal model, those alike in season, place and rain (most
    are dry) as one row with their number in `days`, which weighs the same in the fit."""
    return rows.where(F.col("split") == "train").groupBy(*SEASONAL_FEATURES, "rain_mm").agg(F.count("*").cast("double").alias("days"))


def seasonal_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """Daily rain from season and place: boosted trees with absolute loss
    (a median-type fit, which suits zero-heavy daily rain), saved for forecasts."""
    rows = rows if rows is not None else seasonal_rows(spark, data_dir)
    est = GBTRegressor(featuresCol="features", labelCol="rain_mm", maxIter=60, maxDepth=5, stepSize=0.1,
                       lossType="absolute", weightCol="days", seed=SEED)
    path = mdl.model_path(spark, "seasonal_rain", data_dir, mdl.estimator_spec(est, SEASONAL_FEATURES, "train"))
    return mdl.load_or_fit(spark, path, lambda: mdl.fit_pipeline(counted_days(rows).checkpoint(), SEASONAL_FEATURES, est))


def seasonal_rain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the seasonal rain model (floored at 0)."""
    rows = seasonal_rows(spark, data_dir)
    o = seasonal_model(spark, data_dir, rows).transform(rows.where(F.col("split") == "test"))
    return o.select("station_id", "date", F.col("rain_mm").alias("actual"),
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))


def forecast_calendar(spark: SparkSession, data_dir: str, start: str = "2026-06-01", end: str = "2026-06-30") -> DataFrame:
    """Daily rain forecast for every located place over a date range, from date
    and geography alone (the saved seasonal model), floored at 0."""
    model = seasonal_model(spark, data_dir)
    pl = places.located_places(spark, data_dir).select("place_id", "lat", "lon")
    days = pl.select("place_id", "lat", "lon", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    x = days.select("place_id", "date", *seasonal_inputs(F.col("date"), F.col("lat"), F.col("lon")))
    return model.transform(x).select("place_id", "date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_mm"))


def forecast_recursive(spark: SparkSession, data_dir: str, start: str = "2025-07-01", days: int = 7) -> DataFrame:
    """Roll a next-day rain forecast forward per station: each prediction feeds
    the next day's 3- and 7-day sums; each day is labelled by the grid flood
    rule and scored by `station_flood_model` (null without earlier days). The one-step model is a least-squares fit of rain on yesterday's
    rain, the previous 3- and 7-day sums and the season, over the days before
    `start`; the roll-out runs in
    pandas per partition of stations (sequential in time, vectorised over
    stations), with only the seven coefficients shipped to executors."""
    checkpoint_dir(spark)
    merged = history.merged_history(spark, data_dir).select("station_id", "date", "rain_mm", "lat", "lon").checkpoint()
    m = merged.where(F.col("date") < int(start.replace("-", "")))
    w = Window.partitionBy("station_id").orderBy("date")
    r = F.coalesce(F.col("rain_mm"), F.lit(0.0))
    d = F.to_date(F.col("date").cast("string"), "yyyyMMdd")
    ds, dc = cyclic(F.dayofyear(d), 365.25)
    feats = m.select("station_id", "date", r.alias("y"),
                     F.lag(r, 1).over(w).alias("lag1"),
                     F.sum(r).over(w.rowsBetween(-3, -1)).alias("prev3"),
                     F.sum(r).over(w.rowsBetween(-7, -1)).alias("prev7"), ds.alias("s"), dc.alias("c")).dropna().checkpoint()
    coef = [0.0] * 6  # without earlier days, the forecast is dry
    if not feats.isEmpty():
        lm = mdl.fit_pipeline(feats, ["lag1", "prev3", "prev7", "s", "c"], LinearRegression(
            featuresCol="features", labelCol="y", solver="normal")).stages[-1]
        coef = [float(lm.intercept)] + [float(v) for v in lm.coefficients.toArray()]
    seeds = history.history_seed(spark, data_dir, start, 7)
    start_d = dt.date.fromisoformat(start)

    def roll(batches):
        for pdf in batches:
            hist = np.array(pdf["seed"].tolist(), dtype=float).reshape(len(pdf), 7)
            out = []
            for h in range(days):
                day = start_d + dt.timedelta(days=h)
                ang = 2 * math.pi * day.timetuple().tm_yday / 365.25
                x = np.column_stack([hist[:, -1], hist[:, -3:].sum(1), hist.sum(1),
                                     np.full(len(pdf), math.sin(ang)), np.full(len(pdf), math.cos(ang))])
                pred = np.maximum(coef[0] + x @ np.array(coef[1:]), 0.0)
                hist = np.column_stack([hist[:, 1:], pred])
                out.append(pd.DataFrame({"station_id": pdf["station_id"].values, "date": day,
                                         "forecast_mm": pred, "rain3_mm": hist[:, -3:].sum(1), "rain7_mm": hist.sum(1)}))
            yield pd.concat(out) if out else pd.DataFrame(columns=["station_id", "date", "forecast_mm", "rain3_mm", "rain7_mm"])

    schema = "station_id long, date date, forecast_mm double, rain3_mm double, rain7_mm double"
    f = seeds.mapInPandas(roll, schema)
    f = f.withColumn("flood", flood_label("grid", F.col("forecast_mm"), F.col("rain3_mm"), F.col("rain7_mm")))
    sites = station_sites(merged, read_table(spark, data_dir, "terrain_points")).checkpoint()
    x = f.join(sites, "station_id", "left").select(*f.columns, *station_features("forecast_mm"))
    model = station_flood_model(m, sites)
    if model is None:
        return f.withColumn("flood_probability", F.lit(None).cast("double"))
    scored = model.transform(x)
    return scored.select(*f.columns, mdl.positive_probability(scored).alias("flood_probability"))


def station_sites(merged: DataFrame, terrain: DataFrame) -> DataFrame:
    """Latest position of each station with its nearest terrain (defaults 50 m and 50 km)."""
    at = merged.where("lat is not null and lon is not null").groupBy("station_id").agg(
        F.max_by(F.struct("lat", "lon"), "date").alias("at")).select("station_id", "at.lat", "at.lon")
    near = nearest.nearest_point(at, terrain, "lat", "lon", "point_id", "lat", "lon",
                                 ["elevation", "river_distance"])
    return at.join(near, ["lat", "lon"], "left").select("station_id", "lat", "lon", *live.terrain_defaults())


def station_features(rain: str) -> list:
    return live.flood_feature_columns(F.col(rain), F.col("elevation_m"), F.col("distance_to_river_m"), F.col("lat"),
                                      F.col("lon"), F.col("rain3_mm"), F.col("rain7_mm"))


def station_flood_model(days: DataFrame, sites: DataFrame):
    """Logistic regression of the grid flood rule on rolling rain, terrain and
    position, over the given station-days; None if there are none."""
    w = Window.partitionBy("station_id").orderBy("date")
    r = F.coalesce(F.col("rain_mm"), F.lit(0.0))
    sums = days.select("station_id", r.alias("rain"), F.sum(r).over(w.rowsBetween(-2, 0)).alias("rain3_mm"),
                       F.sum(r).over(w.rowsBetween(-6, 0)).alias("rain7_mm"))
    train = sums.join(sites, "station_id").select(
        flood_label("grid", F.col("rain"), F.col("rain3_mm"), F.col("rain7_mm")).alias("flood"), *station_features("rain")).dropna()
    train = alike_rows(train, FEATURES)
    if train.isEmpty():
        return None
    return mdl.fit_pipeline(train, FEATURES, LogisticRegression(featuresCol="features", labelCol="flood", weightCol="days"))


# ---------------------------------------------------------------- tuning

FOLDS = 3


def usable_folds(rows: DataFrame, label: str, classes: bool) -> list[int]:
    """Folds whose rows can score a model fitted on the others: both have rows and, for
    classifiers, both classes."""
    counts = {(r["fold"], r["y"]): r["n"] for r in rows.groupBy("fold", (F.col(label) if classes else F.lit(0)).alias("y")).agg(F.count("*").alias("n")).collect()}
    wanted = (0, 1) if classes else (0,)
    return [f for f in range(FOLDS) if all(counts.get((f, y)) and any(counts.get((g, y)) for g in range(FOLDS) if g != f) for y in wanted)]


def fit_fold(est, rows: DataFrame, fold: int, evaluator) -> tuple[float, int]:
    """Fit on all folds but one and score that one. Boosting stops when more trees no
    longer help the held-out rows; returns the score and the number of trees, if any."""
    held = F.col("fold") == fold
    if est.hasParam("validationIndicatorCol"):
        model = est.copy({est.validationIndicatorCol: "held"}).fit(rows.withColumn("held", held))
    else:
        model = est.fit(rows.where(~held))
    return evaluator.evaluate(model.transform(rows.where(held))), model.getNumTrees if est.hasParam("validationIndicatorCol") else 0


def tune(est, grid: list[dict], rows: DataFrame, label: str, evaluator, classes: bool) -> list[tuple]:
    """Cross-validate every setting: (setting, mean score, trees), the score null if no fold
    can give one. Fits are chains of short jobs, so several run side by side."""
    folds = usable_folds(rows, label, classes)
    tasks = [(i, fold) for i in range(len(grid)) for fold in folds]
    run = inheritable_thread_target(rows.sparkSession)(lambda task: fit_fold(est.copy(grid[task[0]]), rows, task[1], evaluator))
    with ThreadPoolExecutor(6) as pool:
        found = list(pool.map(run, tasks))
    results = []
    for i, setting in enumerate(grid):
        own = [f for task, f in zip(tasks, found) if task[0] == i]
        results.append((setting, float(np.mean([s for s, _ in own])) if own else None, round(np.mean([n for _, n in own])) if own else 0))
    return results


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search by 3-fold cross-validation around the models in use: ROC AUC for flood
    classifiers, R² for rain regressors. One row per setting with its mean score, the best
    per model flagged. The best is refitted on all training rows, boosted trees with as
    many as helped on held-out rows, and saved as tuned_<model>. Rows without all inputs
    have no part in it; folds of one flood class can't be scored, and readings
    of faulty sensors, whose errors would outweigh all others, are left out."""
    readings = weather_model_rows(spark, data_dir).join(weather.sensor_anomalies(spark, data_dir).select("reading_id"), "reading_id", "left_anti")
    tasks = [
        ("flood", "flood", model_rows(spark, data_dir), FEATURES, BinaryClassificationEvaluator(labelCol="flood", metricName="areaUnderROC"), [
            ("flood_logistic", LogisticRegression(featuresCol="features", labelCol="flood", maxIter=100), "regParam", [0.0001, 0.01, 1.0]),
            ("flood_boosted", boosted_estimator(), "maxDepth", [3, 6])]),
        ("rain", "precipitation_mm", readings, WEATHER_INPUTS, RegressionEvaluator(labelCol="precipitation_mm", metricName="r2"), [
            ("rain_linear", LinearRegression(featuresCol="features", labelCol="precipitation_mm"), "regParam", [0.0, 1.0]),
            ("rain_boosted", rain_estimator(), "maxDepth", [3, 6])]),
    ]
    recs = []
    for task, label, data, feats, evaluator, candidates in tasks:
        train = data.where(F.col("split") == "train").dropna(subset=feats)
        rows = mdl.compact(VectorAssembler(inputCols=feats, outputCol="features").transform(train).withColumn(
            "fold", F.pmod(F.xxhash64(*data.columns[:2]), F.lit(FOLDS)).cast("int")))
        for name, est, param, values in candidates:
            results = tune(est, [{est.getParam(param): v} for v in values], rows, label, evaluator, task == "flood")
            scores = [score for _, score, _ in results]
            best = int(np.nanargmax(scores)) if None not in scores else None
            if best is not None:
                setting, _, trees = results[best]
                chosen = est.copy(setting | ({est.maxIter: trees} if trees else {}))
                chosen.fit(rows).write().overwrite().save(mdl.model_path(spark, f"tuned_{name}", data_dir))
            recs += [(task, name, f"{param}={v}" + (f", trees={trees}" if trees else ""), evaluator.getMetricName(), score, i == best)
                     for i, (v, (_, score, trees)) in enumerate(zip(values, results))]
    return spark.createDataFrame(recs, "task string, model string, params string, metric string, score double, best boolean")


# ---------------------------------------------------------------- live scoring

def score_features(model, feats: DataFrame) -> DataFrame:
    out = model.transform(feats)
    return out.select("city", F.bround(mdl.positive_probability(out), 3).alias("probability"))


def score_snapshot(snap: DataFrame, model) -> DataFrame:
    """Flood probability of every city of a live snapshot, with alert level, recipients
    and river status."""
    scored = score_features(model, live.features_from_prepared(live.prepare_flood_inputs(snap)))
    river = snap.select("city", F.when(F.col("river").isNull() & F.col("level").isNull() & F.col("station").isNull(),
                                       F.lit("N/A")).otherwise(river_status("level")).alias("river_status"))
    lvl = alert_level("probability")
    return scored.join(river, "city").select("city", "probability", lvl.alias("alert_level"),
                                              alert_recipients(lvl).alias("recipients"), "river_status")


def flood_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watched city's current conditions scored by the saved boosted flood model."""
    return score_snapshot(live.current_snapshot(spark, data_dir), boosted_model(spark, data_dir))


def two_stage_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's rain predicted from each watched city's latest weather (floored
    at 0), then fed to the flood model in place of observed rain."""
    snap = live.current_snapshot(spark, data_dir)
    rain_model, _ = rain_boosted_model(spark, data_dir, with_month=False)
    prepared = clean.prepare_inputs(snap, clean.RAIN_INPUTS, ["city"]).select(
        "city", *[F.col(s.name).alias(s.column) for s in clean.RAIN_INPUTS])
    rain = rain_model.transform(prepared).select("city", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_rain_mm"))
    s2 = snap.drop("rain_mm").join(rain, "city").withColumn("rain_mm", F.col("predicted_rain_mm"))
    feats = live.features_from_prepared(live.prepare_flood_inputs(s2))
    scored = boosted_model(spark, data_dir).transform(feats)
    out = scored.select("city", mdl.positive_probability(scored).alias("probability"))
    return rain.join(out, "city").select("city", "predicted_rain_mm", "probability")


def population_at_risk(spark: SparkSession, data_dir: str, threshold: float = 0.85) -> DataFrame:
    """Population of high-probability flood cities per state, largest first."""
    s = flood_scoring(spark, data_dir).where(F.col("probability") > threshold)
    pl = read_table(spark, data_dir, "places").select(places.name_key("city").alias("__k"), F.trim("city").alias("name"),
                                                      "state", "population")
    j = s.withColumn("__k", places.name_key("city")).join(pl, "__k")
    return j.groupBy("state").agg(F.sum(F.coalesce("population", F.lit(0))).cast("long").alias("population"),
                                  F.array_sort(F.collect_set("name")).alias("cities"),
                                  F.avg("probability").alias("mean_probability")).orderBy(F.col("population").desc(), "state")
