"""Geometry operators against brute force, on made-up shapes and the sf0.01 layers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from floodlens.operators import geometry as geo
from floodlens.plans import zones
from tests import geometry_ref as ref

GEOM = "zone_id long, kind string, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def shape(zone_id, parts, kind="Polygon"):
    return (zone_id, "test", (kind, [[[(float(x), float(y)) for x, y in ring] for ring in part] for part in parts]))


def square(x0, y0, s):
    return [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]


def test_validity_reasons(spark):
    shapes = [
        shape(1, [[square(0, 0, 10)]]),
        shape(2, [[[(0, 0), (10, 0), (10, 10), (0, 10)]]]),                       # unclosed
        shape(3, [[[(0, 0), (10, 0), (0, 0)]]]),                                  # short
        shape(4, [[[(0, 0), (10, 0), (20, 0), (0, 0)]]]),                         # empty (collinear)
        shape(5, [[[(0, 0), (10, 10), (10, 0), (0, 4), (0, 0)]]]),                # bow tie: crossing
        shape(6, [[square(0, 0, 10)]], kind="LineString"),
        shape(7, [[square(0, 0, 10), square(2, 2, 2)]]),                          # square with a hole
        shape(8, [[square(0, 0, 10), [(0, 0), (2, 2), (2, 4), (0, 0)]]]),         # hole touching the shell
    ]
    got = {r.zone_id: r.reason for r in geo.validity(spark.createDataFrame(shapes, GEOM), cell=1.0).collect()}
    assert got == {1: None, 2: "unclosed", 3: "short", 4: "empty", 5: "crossing", 6: "kind", 7: None, 8: "crossing"}


def test_axis_repair_is_idempotent(spark):
    df = spark.createDataFrame([shape(1, [[[(y, x) for x, y in square(70, 21, 1)]]]), shape(2, [[square(70, 21, 1)]])], GEOM)
    once = geo.fix_axes(df)
    twice = geo.fix_axes(once.select("zone_id", "kind", "geometry"))
    a = {r.zone_id: (r.swapped, r.geometry) for r in once.collect()}
    b = {r.zone_id: r.geometry for r in twice.collect()}
    assert a[1][0] is True and a[2][0] is False
    assert a[1][1] == a[2][1] == b[1] == b[2]


def test_point_in_polygon_with_hole_and_edges(spark):
    shapes = spark.createDataFrame([shape(1, [[square(0, 0, 10), square(4, 4, 2)]]), shape(2, [[square(10, 0, 10)]])], GEOM)
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 4.0, 5.0), (4, 10.0, 5.0), (5, 25.0, 5.0), (6, 0.0, 0.0)],
                                "k int, x double, y double")
    got = {(r.k, r.zone_id): (r.inside, r.on_boundary) for r in
           geo.point_in_polygons(pts, ["k"], "x", "y", shapes, "zone_id", cell=1.0).collect()}
    assert got == {(1, 1): (True, False), (3, 1): (False, True), (4, 1): (False, True), (4, 2): (False, True),
                   (6, 1): (False, True)}


def test_point_in_polygon_at_any_cell_size(spark):
    """Points and vertices share lattice lines, cell walls among them; every cell size gives the brute-force answer."""
    star = [(0.0, 0.0), (3.0, 1.0), (6.0, 0.0), (5.0, 3.0), (8.0, 5.0), (4.0, 4.0), (3.0, 8.0), (2.0, 4.0), (-1.0, 4.0), (0.0, 0.0)]
    hole = [(2.0, 2.0), (4.0, 2.0), (4.0, 3.0), (2.0, 3.0), (2.0, 2.0)]
    shapes = spark.createDataFrame([shape(1, [[star, hole]]), shape(2, [[square(1.0, 1.0, 6.0)]])], GEOM)
    lattice = [(i * 0.5, j * 0.5) for i in range(-3, 18) for j in range(-1, 18)]
    pts = spark.createDataFrame([(k, x, y) for k, (x, y) in enumerate(lattice)], "k long, x double, y double")

    def status(x, y, rings):
        odd = False
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if abs(cross) < 1e-9 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return "on"
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    odd = not odd
        return "in" if odd else None

    want = {(k, z): status(x, y, rs) for k, (x, y) in enumerate(lattice) for z, rs in [(1, [star, hole]), (2, [square(1.0, 1.0, 6.0)])]}
    want = {key: v for key, v in want.items() if v}
    for cell in (0.5, 0.7, 1.0, 3.0, 50.0, None):
        got = {(r.k, r.zone_id): "on" if r.on_boundary else "in" for r in
               geo.point_in_polygons(pts, ["k"], "x", "y", shapes, "zone_id", cell=cell).collect()}
        assert got == want, cell


def test_clip_density_example(spark):
    # a 10 × 10 square crossed by one horizontal line: length 10, area 100
    zs = spark.createDataFrame([shape(1, [[square(0, 0, 10)]]), shape(2, [[square(10, 0, 10)]]),
                                shape(3, [[square(30, 0, 10), square(33, 3, 4)]])], GEOM)
    segs = spark.createDataFrame([((1,), -5.0, 5.0, 15.0, 5.0), ((2,), 10.0, 0.0, 10.0, 10.0), ((3,), 25.0, 5.0, 45.0, 5.0)],
                                 "seg_id struct<i:int>, x1 double, y1 double, x2 double, y2 double")
    got = {(r.zone_id, r.seg_id.i): r.length for r in geo.clip_lengths(segs, "seg_id", zs, "zone_id", cell=4.0).collect()}
    assert math.isclose(got[(1, 1)], 10.0) and math.isclose(got[(2, 1)], 5.0)
    assert math.isclose(got[(1, 2)], 10.0) and math.isclose(got[(2, 2)], 10.0)   # shared border counts for both
    assert math.isclose(got[(3, 3)], 6.0)                                        # the hole's 4 m are left out
    assert math.isclose(got[(1, 1)] / 100.0, 0.1)


def _layer(spark, data_dir, kind):
    rows = zones.valid_zone_layer(spark, data_dir, kind).select("zone_id", "geometry").collect()
    return {r.zone_id: [[[(v.x, v.y) for v in ring] for ring in part] for part in r.geometry.parts] for r in rows}


def test_places_in_zones_brute_force(spark, data_dir):
    states = _layer(spark, data_dir, "state")
    places = spark.read.parquet(os.path.join(data_dir, "places.parquet")).where("lat is not null and lon is not null").collect()
    want = set()
    for p in places:
        for zid, parts in states.items():
            where = ref.locate((p.lon, p.lat), parts)
            if where == "inside":
                want.add((p.place_id, zid, "within"))
            if where is not None:
                want.add((p.place_id, zid, "intersects"))
    got = {(r.place_id, r.zone_id, r.predicate) for r in zones.places_in_zones(spark, data_dir).collect()}
    assert got == want


def test_river_density_brute_force(spark, data_dir):
    from floodlens.functions.geo import EARTH_RADIUS_M as R

    def proj(x, y):
        return R * math.radians(x), R * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))

    layer = {z: [[[proj(x, y) for x, y in ring] for ring in part] for part in parts]
             for z, parts in _layer(spark, data_dir, None).items()}
    rivers = spark.read.parquet(os.path.join(data_dir, "rivers.parquet")).collect()
    segs = [(proj(a.x, a.y), proj(b.x, b.y)) for r in rivers for part in r.geometry.parts for ring in part
            for a, b in zip(ring[:-1], ring[1:])]
    got = {r.zone_id: r for r in zones.river_density(spark, data_dir).collect()}
    for zid, parts in layer.items():
        length = sum(ref.clipped_length(a, b, parts) for a, b in segs)
        assert math.isclose(got[zid].river_length_m, length, rel_tol=1e-6, abs_tol=1e-3), zid
        assert math.isclose(got[zid].area_m2, ref.area(parts), rel_tol=1e-9)


def test_assign_watershed_brute_force(spark, data_dir):
    from floodlens.functions.geo import EARTH_RADIUS_M as R

    def proj(x, y):
        return R * math.radians(x), R * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))

    ws = _layer(spark, data_dir, "watershed")
    places = spark.read.parquet(os.path.join(data_dir, "places.parquet")).where("lat is not null and lon is not null").collect()
    got = {}
    for r in zones.assign_watershed(spark, data_dir).collect():
        got.setdefault(r.place_id, {})[r.zone_id] = (r.how, r.distance_m)
    for p in places:
        hits = {z for z, parts in ws.items() if ref.locate((p.lon, p.lat), parts) is not None}
        if hits:
            assert set(got[p.place_id]) == hits and all(h == "inside" for h, _ in got[p.place_id].values())
        else:
            q = proj(p.lon, p.lat)
            best = min((min(ref.seg_distance(q, proj(*a), proj(*b)) for _, a, b in ref.edges_of(parts)), z)
                       for z, parts in ws.items())
            (zid, (how, dist)), = got[p.place_id].items()
            assert how == "nearest" and math.isclose(dist, best[0], rel_tol=1e-9) and zid == best[1]
