"""Rasters and stations per zone, against a plain scan of all cells or rows."""

from collections import defaultdict

import pytest

from floodlens.operators import raster
from floodlens.plans import history, zones
from floodlens.sources.tables import read_table
from tests.geometry_ref import locate


def covers(parts, x, y):
    return locate((x, y), parts) is not None


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return {kind: {r.zone_id: [[[tuple(v) for v in ring] for ring in part] for part in r.geometry.parts] for r in zones.valid_zone_layer(spark, data_dir, kind).select("zone_id", "geometry").collect()}
            for kind in ("state", "watershed")}


def test_tiles_assembled_from_cells_equal_the_landed_ones(spark):
    # Made-up tiles on one grid; the second has a row and a value missing.
    cells = [(1, 5 + k // 3, 2 + k % 3, float(k)) for k in range(6)] + [(2, 5, 3, 7.0), (2, 5, 4, None)]
    extents = spark.createDataFrame([(i, 5, 2, 2, 3, "a") for i in (1, 2, 3)], "id int, grow0 int, gcol0 int, n_rows int, n_cols int, name string")
    df = spark.createDataFrame(cells, "id int, grow int, gcol int, value double")
    rows = raster.assemble_tiles(df, ["id"], extents, ["id"], -1.0).orderBy("id").collect()
    assert [r.cells for r in rows] == [[0, 1, 2, 3, 4, 5], [-1, 7, -1, -1, -1, -1]] and rows[0].name == "a" and rows[0].nodata == -1


def test_state_rasters_hold_exactly_the_states_cells(spark, data_dir, layers):
    landed, grid = defaultdict(dict), set()
    for r in raster.explode_cells(zones.monthly_tiles(read_table(spark, data_dir, "rain_month_tiles")), ["year", "month"]).collect():
        at = (round(r.lat, 6), round(r.lon, 6))
        grid.add(at)
        landed[r.year, r.month][at] = r.value if r.value is not None and r.value >= 0 else None
    inside = {z: {(lat, lon) for lat, lon in grid if covers(g, lon, lat)} for z, g in layers["state"].items()}
    want = {(z, *month): {at: cells[at] for at in own & cells.keys()} for z, own in inside.items() for month, cells in landed.items() if own & cells.keys()}
    tiles = zones.state_rain_rasters(spark, data_dir)
    headers = tiles.collect()
    assert {(r.zone_id, r.year, r.month) for r in headers} == want.keys() and len(want) > 50
    for r in headers:
        own = inside[r.zone_id]
        assert len(r.cells) == r.n_rows * r.n_cols and r.nodata == -9999
        edges = (min(x for _, x in own) - r.dx / 2, max(y for y, _ in own) + r.dy / 2, max(x for _, x in own) + r.dx / 2, min(y for y, _ in own) - r.dy / 2)
        assert (r.x0, r.y0, r.x0 + r.n_cols * r.dx, r.y0 - r.n_rows * r.dy) == pytest.approx(edges)
    got = defaultdict(dict)
    back = raster.explode_cells(tiles.selectExpr("xxhash64(zone_id, year, month) as tile_id", "*"), ["zone_id", "year", "month"])
    for r in back.where("value is not null").collect():
        got[r.zone_id, r.year, r.month][round(r.lat, 6), round(r.lon, 6)] = r.value
    assert got == {k: valid for k, cells in want.items() if (valid := {at: v for at, v in cells.items() if v is not None})}


def test_zone_means_equal_a_scan_of_all_cells(spark, data_dir, layers):
    tiles = read_table(spark, data_dir, "rain_tiles")
    cells = raster.rain_cells(tiles).collect()
    spots = {(r.lat, r.lon) for r in cells}
    homes = {at: {kind: [z for z, g in layer.items() if covers(g, at[1], at[0])] for kind, layer in layers.items()} for at in spots}
    sums = defaultdict(list)
    for r in cells:
        for z in homes[r.lat, r.lon]["watershed"]:
            if r.value is not None:
                sums[z, r.date].append(r.value)
    rows = zones.zonal_rain_mean(spark, data_dir).collect()
    assert len(rows) == len(layers["watershed"]) * raster.dated_files(tiles).count()
    for r in rows:
        own = sums.get((r.zone_id, r.date), [])
        assert r.valid_cells == len(own) and r.mean_mm == pytest.approx(sum(own) / len(own) if own else 0)
    kept = {(r.tile_id, r.row, r.col) for r in zones.rain_cells_in_states(spark, data_dir).collect()}
    assert kept == {(r.tile_id, r.row, r.col) for r in cells if homes[r.lat, r.lon]["state"]}


def test_river_fraction_equals_a_scan_of_all_cells(spark, data_dir, layers):
    cells = [r for r in raster.explode_cells(zones.terrain_band(spark, data_dir, "river_distance")).collect() if r.value is not None]
    for r in zones.zonal_river_fraction(spark, data_dir).collect():
        own = [c.value for c in cells if covers(layers["watershed"][r.zone_id], c.lon, c.lat)]
        near = sum(v < 0.01 for v in own)
        assert (r.valid_cells, r.near_cells) == (len(own), near) and r.fraction == pytest.approx(near / len(own) if own else 0)


def test_state_means_equal_a_scan_of_all_stations(spark, data_dir, layers):
    names = {r.zone_id: r.name for r in read_table(spark, data_dir, "zones").collect()}
    at: dict = {}
    for r in read_table(spark, data_dir, "rain_daily").select("station_id", "lat", "lon").distinct().collect():
        at[r.station_id] = min(at.get(r.station_id, (r.lat, r.lon)), (r.lat, r.lon))
    homes = {s: [names[z] for z, g in layers["state"].items() if covers(g, lon, lat)] for s, (lat, lon) in at.items()}
    rain = defaultdict(list)
    for r in history.merged_history(spark, data_dir).where("rain_mm is not null").select("station_id", "date", "rain_mm").collect():
        for state in homes[r.station_id]:
            rain[state, r.date].append(r.rain_mm)
    rows = zones.state_station_means(spark, data_dir).collect()
    assert {(r.state, r.date) for r in rows} == rain.keys() and len(rows) == len(rain)
    for r in rows:
        own = rain[r.state, r.date]
        assert r.stations == len(own) and r.mean_rain_mm == pytest.approx(sum(own) / len(own))
