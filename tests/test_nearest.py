import random

import pytest
from pyspark.sql import functions as F

from floodlens.operators import nearest
from floodlens.plans import places
from floodlens.sources.payloads import station_features
from floodlens.sources.tables import read_table
from tests.geodesy_ref import vincenty_km


@pytest.fixture(scope="module")
def points():
    """Made-up points: dense clusters, ties, and left points far from all others."""
    rng = random.Random(6)
    right = [(i, rng.choice([20.0, 23.0]) + rng.randrange(100) / 100, rng.choice([68.0, 74.0]) + rng.randrange(100) / 100) for i in range(3000)]
    right += [(i + 5000, lat, lon) for i, lat, lon in right[:50]] + [(9000, None, 70.0)]
    left = [(20 + 4 * rng.random(), 68 + 7 * rng.random()) for _ in range(150)]
    left += [(rng.uniform(-60, 60), rng.uniform(-100, 160)) for _ in range(60)] + [(21.5, 71.0), (None, 71.0)] + left[:3]
    return left, right


@pytest.mark.parametrize("metric", ["deg2", "geodesic_km"])
def test_near_and_far_points_equal_brute_force(spark, points, metric):
    left, right = points
    a, b = spark.createDataFrame(left, "lat double, lon double"), spark.createDataFrame(right, "id long, rlat double, rlon double")
    found = {(r.lat, r.lon): r for r in nearest.nearest_point(a, b, "lat", "lon", "id", "rlat", "rlon", ["rlat"], metric).collect()}
    assert found.keys() == {p for p in left if None not in p}
    for (lat, lon), r in found.items():
        if metric == "deg2":
            assert (r.d2, r.id) == min(((x - lat) ** 2 + (y - lon) ** 2, i) for i, x, y in right if x is not None)
        else:
            assert r.d2 == pytest.approx(min(vincenty_km(lat, lon, x, y) for i, x, y in right if x is not None), rel=5e-4, abs=1e-6)


def test_far_points_open_few_cells(spark, points):
    _, right = points
    cells = spark.createDataFrame(right, "id long, __rlat double, __rlon double").where("__rlat is not null").withColumn(
        "__cell", F.struct(F.floor(F.col("__rlat") * 20).alias("i"), F.floor(F.col("__rlon") * 20).alias("j")))
    far = spark.createDataFrame([(0.0, 10.0), (50.0, 60.0), (22.0, 120.0)], "__qlat double, __qlon double")
    opened = nearest._open_cells(far, cells, lambda lat, lon: F.pow(lat - F.col("__qlat"), 2) + F.pow(lon - F.col("__qlon"), 2), "deg2")
    assert 3 <= opened.count() <= 60 < cells.select("__cell").distinct().count() / 10


def test_nearest_gauges_equal_a_search_of_all(spark, data_dir):
    gauges = [r for r in station_features(read_table(spark, data_dir, "payloads")).collect() if None not in (r.lat, r.lon)]
    rows = {r.place_id: r for r in places.nearest_gauge(spark, data_dir).collect()}
    sites = places.located_places(spark, data_dir).collect()
    assert rows.keys() == {p.place_id for p in sites} and gauges
    for p in sites:
        away = sorted((vincenty_km(p.lat, p.lon, g.lat, g.lon), g.station_id) for g in gauges)
        r = rows[p.place_id]
        assert r.distance_km == pytest.approx(away[0][0], rel=5e-4, abs=1e-6)
        assert r.station_id in {station for km, station in away if km <= away[0][0] * 1.0005 + 1e-6}
        assert r.station_label == (r.station_id if r.distance_km <= 30 else "Auto-Calculated")
