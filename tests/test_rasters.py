"""Raster operators on small made-up tiles."""

import math

from pyspark.sql import functions as F

from floodlens.operators import raster

TILE = "tile_id long, band string, x0 double, y0 double, dx double, dy double, n_rows int, n_cols int, nodata double, cells array<double>"


def test_slope_example(spark):
    # two rows of 1, 4, 9 give 3, 4, 5 in each row
    t = spark.createDataFrame([(1, "elevation", 68.0, 25.0, 1.0, 1.0, 2, 3, -9999.0, [1.0, 4.0, 9.0, 1.0, 4.0, 9.0])], TILE)
    cells = raster.mosaic(raster.explode_cells(t), 25.0, 68.0)
    got = {(r.grow, r.gcol): r.slope for r in raster.gradient_slope(cells).collect()}
    assert [got[(0, c)] for c in range(3)] == [3.0, 4.0, 5.0] and [got[(1, c)] for c in range(3)] == [3.0, 4.0, 5.0]


def test_slope_null_next_to_nodata(spark):
    t = spark.createDataFrame([(1, "elevation", 68.0, 25.0, 1.0, 1.0, 1, 3, -9999.0, [1.0, -9999.0, 9.0])], TILE)
    got = {r.gcol: r.slope for r in raster.gradient_slope(raster.mosaic(raster.explode_cells(t), 25.0, 68.0)).collect()}
    assert got[0] is None and got[1] is None and got[2] is None


def test_sample_edges_and_outside(spark):
    t = spark.createDataFrame([(1, "elevation", 68.0, 25.0, 0.5, 0.5, 2, 2, -1.0, [1.0, 2.0, 3.0, -1.0])], TILE)
    pts = spark.createDataFrame([(1, 24.9, 68.1), (2, 24.9, 68.6), (3, 24.4, 68.1), (4, 24.4, 68.6), (5, 25.1, 68.1),
                                 (6, 25.0, 68.0), (7, 24.5, 68.5)], "k int, lat double, lon double")
    got = {r.k: r.v for r in raster.sample(pts, t, raster.explode_cells(t), "lat", "lon", ["k"], "v").collect()}
    # cell (r, c) covers lon [x0 + c·dx, …) and lat (…, y0 − r·dy]
    assert got == {1: 1.0, 2: 2.0, 3: 3.0, 4: None, 5: None, 6: 1.0, 7: None}
