"""Vector geometry on Spark: layers as edge tables, joined by grid cells.

A geometry is struct<kind, parts: array<array<array<struct<x, y>>>>> (part →
ring → vertex; x = lon, y = lat). Exploding consecutive vertex pairs gives an
edge table (id, part, ring, idx, x1, y1, x2, y2). Spatial predicates become
equi joins on a bucket key followed by exact arithmetic:

* point in polygon: edges are cut at the column walls of a grid, so a point meets
  only the pieces in its own cell; what lies beyond the cell is one parity per
  cell, counted once per shape (holes by even–odd). Cells without edges are
  wholly inside or outside;
* nearest segment: points probe the 3×3 grid cells around them, accepting a
  hit closer than the cell size, retrying the rest with wider cells;
* clipping: a segment is cut at its crossings with a zone's edges and each
  piece is kept when its midpoint is inside or on the zone.

No step builds all pairs of points and shapes; cells follow the density of edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodlens.functions.geo import EARTH_RADIUS_M
from floodlens.session import checkpoint_dir

VERTEX = "struct<x:double,y:double>"


# ---------------------------------------------------------------- vertices and rings

def all_vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom["parts"]))


def swap_xy(geom: Column) -> Column:
    """Exchange x and y of every vertex of every ring and part."""
    parts = F.transform(geom["parts"], lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct(v["y"].alias("x"), v["x"].alias("y")))))
    return F.struct(geom["kind"].alias("kind"), parts.alias("parts"))


def is_latitude_first(geom: Column) -> Column:
    """True when every vertex has x < y: in a region where every longitude
    exceeds every latitude, such a geometry was stored latitude-first."""
    return F.forall(all_vertices(geom), lambda v: v["x"] < v["y"])


def fix_axes(df: DataFrame, geom: str = "geometry") -> DataFrame:
    """Swap latitude-first geometries (idempotent); adds `swapped` and bounds."""
    swapped = F.coalesce(is_latitude_first(F.col(geom)), F.lit(False))
    fixed = F.when(swapped, swap_xy(F.col(geom))).otherwise(F.col(geom))
    out = df.withColumn("swapped", swapped).withColumn(geom, fixed)
    verts = all_vertices(F.col(geom))
    return out.select(
        *df.columns, "swapped",
        F.array_min(F.transform(verts, lambda v: v["x"])).alias("min_x"),
        F.array_max(F.transform(verts, lambda v: v["x"])).alias("max_x"),
        F.array_min(F.transform(verts, lambda v: v["y"])).alias("min_y"),
        F.array_max(F.transform(verts, lambda v: v["y"])).alias("max_y"))


def project_geometry(geom: Column) -> Column:
    """Every vertex to EPSG:3857 metres."""
    r = EARTH_RADIUS_M
    parts = F.transform(geom["parts"], lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct((F.lit(r) * F.radians(v["x"])).alias("x"),
                                 (F.lit(r) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(v["y"]) / 2))).alias("y")))))
    return F.struct(geom["kind"].alias("kind"), parts.alias("parts"))


def rings(df: DataFrame, id_col: str, geom: str = "geometry") -> DataFrame:
    """One row per ring: (id, part, ring, verts)."""
    p = df.select(id_col, F.posexplode(F.col(geom)["parts"]).alias("part", "__p"))
    return p.select(id_col, "part", F.posexplode("__p").alias("ring", "verts"))


def ring_area(verts: Column) -> Column:
    """Signed shoelace area of a ring's vertex list (closing edge included)."""
    n = F.size(verts)
    terms = F.transform(F.sequence(F.lit(0), n - 1), lambda i: (
        verts[i]["x"] * verts[(i + 1) % n]["y"] - verts[(i + 1) % n]["x"] * verts[i]["y"]))
    return F.when(n > 0, F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2).otherwise(0.0)


def edges(df: DataFrame, id_col: str, geom: str = "geometry", close: bool = False) -> DataFrame:
    """Edge table: consecutive vertex pairs of every ring (rings are taken as
    stored; a closed ring ends with its first vertex). With `close`, a ring that
    ends elsewhere gets the edge back to its start."""
    r = rings(df, id_col, geom)
    if close:
        v = F.col("verts")
        r = r.where(F.size(v) > 0).withColumn("verts", F.when(F.element_at(v, -1) == F.element_at(v, 1), v).otherwise(
            F.concat(v, F.array(F.element_at(v, 1)))))
    pairs = F.transform(F.sequence(F.lit(0), F.size("verts") - 2), lambda i: F.struct(
        i.alias("idx"), F.col("verts")[i]["x"].alias("x1"), F.col("verts")[i]["y"].alias("y1"),
        F.col("verts")[i + 1]["x"].alias("x2"), F.col("verts")[i + 1]["y"].alias("y2")))
    return r.where(F.size("verts") >= 2).select(id_col, "part", "ring", F.size("verts").alias("n"),
                                               F.inline(pairs))


def cell_size(e: DataFrame) -> float:
    """Side of square cells that hold about one edge each if edges were spread evenly."""
    st = e.agg(F.count(F.lit(1)).alias("n"), F.min(F.least("x1", "x2")).alias("a"), F.max(F.greatest("x1", "x2")).alias("b"),
               F.min(F.least("y1", "y2")).alias("c"), F.max(F.greatest("y1", "y2")).alias("d")).first()
    if not st["n"]:
        return 1.0
    return max(st["b"] - st["a"], st["d"] - st["c"], 1e-6) / max(1.0, math.sqrt(st["n"]))


def cell_range(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def in_cells(df: DataFrame, cols: list[str], cell: float) -> DataFrame:
    """`cols` once per grid cell (__i, __j) that the box x1, y1, x2, y2 overlaps."""
    return df.select(*cols, F.explode(cell_range(F.least("x1", "x2"), F.greatest("x1", "x2"), cell)).alias("__i"),
                     cell_range(F.least("y1", "y2"), F.greatest("y1", "y2"), cell).alias("__jr")).select(
        *cols, "__i", F.explode("__jr").alias("__j"))


# ---------------------------------------------------------------- validity

def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_touch(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Closed segments p and q intersect or touch (collinear overlap included)."""
    o1 = _orient(p1x, p1y, p2x, p2y, q1x, q1y)
    o2 = _orient(p1x, p1y, p2x, p2y, q2x, q2y)
    o3 = _orient(q1x, q1y, q2x, q2y, p1x, p1y)
    o4 = _orient(q1x, q1y, q2x, q2y, p2x, p2y)
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    overlap = ((F.greatest(p1x, p2x) >= F.least(q1x, q2x)) & (F.greatest(q1x, q2x) >= F.least(p1x, p2x))
               & (F.greatest(p1y, p2y) >= F.least(q1y, q2y)) & (F.greatest(q1y, q2y) >= F.least(p1y, p2y)))
    return F.when(collinear, overlap).otherwise((o1 * o2 <= 0) & (o3 * o4 <= 0))


def validity(zones: DataFrame, id_col: str = "zone_id", geom: str = "geometry", cell: float | None = None) -> DataFrame:
    """First failing test per zone, null when valid: 'kind' (not a polygon or
    multipolygon), 'unclosed', 'short' (ring under 4 vertices), 'empty' (zero
    shoelace area) or 'crossing' (two non-adjacent edges of one part meet).

    The crossing test is a self-join of each part's edges within grid cells, so
    it grows with edges per cell, not edges squared."""
    r = rings(zones, id_col, geom)
    n = F.size("verts")
    ring_checks = r.groupBy(id_col).agg(
        F.max(F.when(n > 0, ~(F.col("verts")[0] == F.col("verts")[n - 1])).otherwise(True)).alias("__unclosed"),
        F.max(n < 4).alias("__short"),
        F.max(ring_area(F.col("verts")) == 0).alias("__empty"))
    e = edges(zones, id_col, geom)
    eb = in_cells(e, e.columns, cell or cell_size(e))
    a = eb.select(id_col, "part", "ring", "n", "idx", "__i", "__j", *[F.col(c).alias(f"a_{c}") for c in ("x1", "y1", "x2", "y2")])
    b = eb.select(id_col, "part", F.col("ring").alias("ring_b"), F.col("idx").alias("idx_b"), "__i", "__j",
                  *[F.col(c).alias(f"b_{c}") for c in ("x1", "y1", "x2", "y2")])
    pairs = a.join(b, [id_col, "part", "__i", "__j"]).where(
        (F.col("ring") < F.col("ring_b")) | ((F.col("ring") == F.col("ring_b")) & (F.col("idx") < F.col("idx_b"))))
    same = F.col("ring") == F.col("ring_b")
    adjacent = same & ((F.col("idx_b") - F.col("idx") == 1) | ((F.col("idx") == 0) & (F.col("idx_b") == F.col("n") - 2)))
    hits = pairs.where(~adjacent & segments_touch(
        F.col("a_x1"), F.col("a_y1"), F.col("a_x2"), F.col("a_y2"),
        F.col("b_x1"), F.col("b_y1"), F.col("b_x2"), F.col("b_y2"))).select(id_col).distinct().withColumn(
        "__crossing", F.lit(True))
    kind_ok = F.col(geom)["kind"].isin("Polygon", "MultiPolygon")
    out = zones.select(id_col, kind_ok.alias("__kind_ok")).join(ring_checks, id_col, "left").join(hits, id_col, "left")
    reason = (F.when(~F.col("__kind_ok"), "kind")
              .when(F.coalesce("__unclosed", F.lit(False)), "unclosed")
              .when(F.coalesce("__short", F.lit(False)), "short")
              .when(F.coalesce("__empty", F.lit(False)), "empty")
              .when(F.coalesce("__crossing", F.lit(False)), "crossing"))
    return out.select(id_col, reason.isNull().alias("valid"), reason.alias("reason"))


# ---------------------------------------------------------------- point in polygon

def polygon_cells(shapes: DataFrame, id_col: str, geom: str, cell: float, on_tol: float) -> DataFrame:
    """Shapes cut up by grid cell (__i, __j), for counting the edges to the right of a point.

    Each edge is cut at the walls between columns. A row holds the edge, the
    heights `__ya` and `__yb` of its piece in this column, and `__wall`: whether it
    goes on through the right wall, at `__yb`. A closed ring crosses the rest of
    the plane right of the wall an odd number of times at height y exactly when
    an odd number of its wall crossings lie above y. Those in higher cells are the
    same for the whole cell: where they are odd, the cell gets a row with
    `__flip` = 1 and no edge, as do the cells in between that no edge touches."""
    e = edges(shapes, id_col, geom, close=True)
    ax, bx = F.least("x1", "x2"), F.greatest("x1", "x2")
    first = F.col("x1") <= F.col("x2")
    e = e.select(id_col, "part", "x1", "y1", "x2", "y2", ax.alias("__ax"), bx.alias("__bx"),
                 F.when(first, F.col("y1")).otherwise(F.col("y2")).alias("__ay"),
                 F.when(first, F.col("y2")).otherwise(F.col("y1")).alias("__by"),
                 F.explode(cell_range(ax - on_tol, bx + on_tol, cell)).alias("__i"))

    def height(wall: Column) -> Column:
        share = F.try_divide(wall - F.col("__ax"), F.col("__bx") - F.col("__ax"))
        return F.when(wall < F.col("__ax"), F.col("__ay")).when(wall >= F.col("__bx"), F.col("__by")).otherwise(
            F.col("__ay") + share * (F.col("__by") - F.col("__ay")))

    left, right = F.col("__i") * F.lit(cell), (F.col("__i") + 1) * F.lit(cell)
    # a piece lies in every cell where a point within on_tol of it may be
    near = (height(left - on_tol), height(right + on_tol))
    pieces = e.select(id_col, "part", "x1", "y1", "x2", "y2", "__i", height(left).alias("__ya"), height(right).alias("__yb"),
                      cell_range(F.least(*near) - on_tol, F.greatest(*near) + on_tol, cell).alias("__js"), ((F.col("__ax") <= right) & (right < F.col("__bx"))).alias("__through"))
    items = pieces.withColumn("__j", F.explode("__js")).withColumn(
        "__wall", F.col("__through") & (F.col("__j") == F.floor(F.col("__yb") / cell))).drop("__js", "__through")
    higher = Window.partitionBy(id_col, "part", "__i").orderBy(F.col("__j").desc())
    used = items.groupBy(id_col, "part", "__i", "__j").agg(F.count_if("__wall").alias("__n")).select(
        id_col, "part", "__i", "__j", F.lag("__j").over(higher).alias("__next"),
        F.sum("__n").over(higher.rowsBetween(Window.unboundedPreceding, -1)).alias("__above"))
    flips = used.where(F.col("__above") % 2 == 1).select(
        id_col, "part", "__i", F.explode(F.sequence(F.col("__j"), F.col("__next") - 1)).alias("__j"), F.lit(1).alias("__flip"))
    return items.withColumn("__flip", F.lit(0)).unionByName(flips, allowMissingColumns=True)


def point_in_polygons(points: DataFrame, keys: list[str], px: str, py: str, shapes: DataFrame, id_col: str,
                      geom: str = "geometry", cell: float | None = None, on_tol: float = 1e-9) -> DataFrame:
    """For every (point, shape) with the point inside or on the shape:
    (keys..., id_col, inside, on_boundary). `inside` is the interior (odd
    crossing parity in some part, not on any ring); `on_boundary` means on an
    outer ring or hole edge (within `on_tol` in coordinate units)."""
    cell = cell or cell_size(edges(shapes, id_col, geom))
    pts = points.select(*keys, F.col(px).alias("__px"), F.col(py).alias("__py")).where(
        F.col("__px").isNotNull() & F.col("__py").isNotNull()).withColumns({
            "__i": F.floor(F.col("__px") / cell).cast("long"), "__j": F.floor(F.col("__py") / cell).cast("long")})
    j = pts.join(polygon_cells(shapes, id_col, geom, cell, on_tol), ["__i", "__j"])
    x, y = F.col("__px"), F.col("__py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddle = (F.col("__ya") > y) != (F.col("__yb") > y)
    xcross = x1 + F.try_divide((y - y1) * (x2 - x1), (y2 - y1))
    crossings = (F.when(straddle & (x < xcross), 1).otherwise(0) + F.when(F.col("__wall") & (F.col("__yb") > y), 1).otherwise(0)
                 + F.col("__flip"))
    length = F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
    on = ((F.abs(_orient(x1, y1, x2, y2, x, y)) <= F.lit(on_tol) * length)
          & x.between(F.least(x1, x2) - on_tol, F.greatest(x1, x2) + on_tol)
          & y.between(F.least(y1, y2) - on_tol, F.greatest(y1, y2) + on_tol))
    per_part = j.groupBy(*keys, id_col, "part").agg(
        (F.sum(crossings) % 2 == 1).alias("__odd"), F.max(F.coalesce(on, F.lit(False))).alias("__on"))
    per_shape = per_part.groupBy(*keys, id_col).agg(F.max("__odd").alias("__odd"), F.max("__on").alias("on_boundary"))
    return per_shape.where(F.col("__odd") | F.col("on_boundary")).select(
        *keys, id_col, (F.col("__odd") & ~F.col("on_boundary")).alias("inside"), "on_boundary")


# ---------------------------------------------------------------- nearest segment

def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance from a point to a closed segment (clamped projection)."""
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2))).otherwise(0.0)
    # the stored far end, so that segments sharing it tie exactly
    cx, cy = F.when(t == 1, x2).otherwise(x1 + t * dx), F.when(t == 1, y2).otherwise(y1 + t * dy)
    return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))


def nearest_segment(points: DataFrame, keys: list[str], px: str, py: str, segs: DataFrame, seg_id: str,
                    initial_cell: float | None = None, extent: float | None = None, with_id: bool = True) -> DataFrame:
    """Per point, the least planar distance to any segment (x1, y1, x2, y2),
    ties to the lowest `seg_id`: (keys..., distance, seg_id).

    Segments are registered in every grid cell their bounding box overlaps;
    points probe their 3×3 block, and a best hit closer than the cell size is
    final (a segment outside the block lies at least one cell away). The rest
    retry with cells four times wider, until one cell spans the extent."""
    checkpoint_dir(points.sparkSession)
    pts = points.select(*keys, F.col(px).alias("__px"), F.col(py).alias("__py")).where(
        F.col("__px").isNotNull() & F.col("__py").isNotNull())
    s = segs.select(F.col(seg_id).alias("__sid"), "x1", "y1", "x2", "y2")
    # read by the sizing step and by every level: materialise both sides once
    pts, s = pts.checkpoint(), s.checkpoint()
    if extent is None or initial_cell is None:
        st = (s.agg(F.count(F.lit(1)).alias("n"), F.min(F.least("x1", "x2")).alias("a"), F.max(F.greatest("x1", "x2")).alias("b"),
                    F.min(F.least("y1", "y2")).alias("c"), F.max(F.greatest("y1", "y2")).alias("d"))
              .crossJoin(pts.agg(F.min("__px").alias("e"), F.max("__px").alias("f"), F.min("__py").alias("g"),
                                 F.max("__py").alias("h")))).first()
        if not st or not st["n"] or st["e"] is None:
            return pts.select(*keys, F.lit(None).cast("double").alias("distance"),
                              F.lit(None).cast(s.schema["__sid"].dataType).alias(seg_id)).limit(0)
        span = max(max(st["b"], st["f"]) - min(st["a"], st["e"]), max(st["d"], st["h"]) - min(st["c"], st["g"]), 1e-9)
        extent = extent or span
        initial_cell = initial_cell or max(span / math.sqrt(max(st["n"], 1)), span / 4096.0)
    b = initial_cell
    results = []
    remaining = pts
    while True:
        final = b > extent
        cells = s.select("*", F.explode(cell_range(F.least("x1", "x2"), F.greatest("x1", "x2"), b)).alias("__i"),
                         cell_range(F.least("y1", "y2"), F.greatest("y1", "y2"), b).alias("__jr")).select(
            "__sid", "x1", "y1", "x2", "y2", "__i", F.explode("__jr").alias("__j"))
        ci = F.floor(F.col("__px") / b).cast("long")
        cj = F.floor(F.col("__py") / b).cast("long")
        probes = remaining.select(*keys, "__px", "__py", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(8)), lambda k: F.struct((ci + F.floor(k / 3) - 1).cast("long").alias("__i"),
                                                               (cj + k % 3 - 1).cast("long").alias("__j")))).alias("__c")
                                  ).select(*keys, "__px", "__py", "__c.__i", "__c.__j")
        d = point_segment_distance(F.col("__px"), F.col("__py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
        cand = probes.join(cells, ["__i", "__j"]).select(*keys, d.alias("__d"), "__sid")
        if with_id:
            # nearest segment per point, ties to the lowest id; limited per key before the shuffle
            w = Window.partitionBy(*keys).orderBy(F.col("__d"), F.col("__sid"))
            best = cand.withColumn("__k", F.row_number().over(w)).where(F.col("__k") == 1).select(
                *keys, F.struct(F.col("__d").alias("d"), F.col("__sid").alias("sid")).alias("__best"))
        else:
            # distance only: a hash aggregate with a map-side partial
            best = cand.groupBy(*keys).agg(F.min("__d").alias("__dmin")).select(
                *keys, F.struct(F.col("__dmin").alias("d"), F.lit(None).alias("sid")).alias("__best"))
        if not final:
            best = best.where(F.col("__best.d") < F.lit(b))
        best = best.checkpoint()
        results.append(best)
        if final:
            break
        remaining = remaining.join(best.select(*keys), keys, "left_anti")
        if remaining.isEmpty():
            break
        remaining = remaining.checkpoint()
        b *= 4.0
    merged = results[0]
    for r in results[1:]:
        merged = merged.unionByName(r)
    return merged.select(*keys, F.col("__best.d").alias("distance"), F.col("__best.sid").alias(seg_id))


# ---------------------------------------------------------------- clipping

def segment_cuts(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Parameters t ∈ [0, 1] along segment p where it meets segment q: the
    crossing point, or both ends of a collinear overlap (empty otherwise)."""
    rx, ry = p2x - p1x, p2y - p1y
    sx, sy = q2x - q1x, q2y - q1y
    denom = rx * sy - ry * sx
    qpx, qpy = q1x - p1x, q1y - p1y
    t = F.try_divide(qpx * sy - qpy * sx, denom)
    u = F.try_divide(qpx * ry - qpy * rx, denom)
    proper = F.when((denom != 0) & t.between(0, 1) & u.between(0, 1), F.array(t)).otherwise(F.array().cast("array<double>"))
    rr = rx * rx + ry * ry
    collinear = (denom == 0) & ((qpx * ry - qpy * rx) == 0) & (rr > 0)
    t0 = F.try_divide(qpx * rx + qpy * ry, rr)
    t1 = F.try_divide((q2x - p1x) * rx + (q2y - p1y) * ry, rr)
    over = F.filter(F.array(F.greatest(F.least(t0, t1), F.lit(0.0)), F.least(F.greatest(t0, t1), F.lit(1.0))),
                    lambda v: v.between(0, 1))
    overlap_ok = (F.greatest(t0, t1) >= 0) & (F.least(t0, t1) <= 1)
    return F.when(collinear, F.when(overlap_ok, over).otherwise(F.array().cast("array<double>"))).otherwise(proper)


def clip_lengths(segs: DataFrame, seg_id: str, shapes: DataFrame, shape_id: str, geom: str = "geometry",
                 cell: float | None = None, on_tol: float = 1e-6) -> DataFrame:
    """Length of every segment's part inside or on each shape: (shape_id,
    seg_id, length). Segments and shape edges meet in grid cells; each segment
    is cut at every crossing with the shape's edges and the pieces whose
    midpoints are inside or on the shape are summed. Pieces inside holes drop
    out by the parity rule."""
    e = edges(shapes, shape_id, geom)
    cell = cell or cell_size(e)
    sc = in_cells(segs, [seg_id, "x1", "y1", "x2", "y2"], cell)
    # candidate (segment, shape) pairs: the segment's cells meet the shape's bounding box
    bbox = e.groupBy(shape_id).agg(F.min(F.least("x1", "x2")).alias("x1"), F.max(F.greatest("x1", "x2")).alias("x2"),
                                   F.min(F.least("y1", "y2")).alias("y1"), F.max(F.greatest("y1", "y2")).alias("y2"))
    bc = in_cells(bbox.select(shape_id, "x1", "y1", "x2", "y2", F.col("x1").alias("bx1"), F.col("x2").alias("bx2"),
                              F.col("y1").alias("by1"), F.col("y2").alias("by2")), [shape_id, "bx1", "bx2", "by1", "by2"], cell)
    cand = sc.join(bc, ["__i", "__j"]).where(
        (F.greatest("x1", "x2") >= F.col("bx1")) & (F.least("x1", "x2") <= F.col("bx2"))
        & (F.greatest("y1", "y2") >= F.col("by1")) & (F.least("y1", "y2") <= F.col("by2"))).select(
        seg_id, shape_id, "x1", "y1", "x2", "y2").distinct()
    ec = in_cells(e.select(shape_id, F.col("x1").alias("ex1"), F.col("y1").alias("ey1"), F.col("x2").alias("ex2"),
                           F.col("y2").alias("ey2"), "x1", "y1", "x2", "y2"),
                  [shape_id, "ex1", "ey1", "ex2", "ey2"], cell)
    pairs = sc.join(ec, ["__i", "__j"])
    cuts = segment_cuts(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
                        F.col("ex1"), F.col("ey1"), F.col("ex2"), F.col("ey2"))
    cutsets = pairs.select(seg_id, shape_id, F.explode(cuts).alias("t")).groupBy(seg_id, shape_id).agg(
        F.collect_set("t").alias("__ts"))
    per = cand.join(cutsets, [seg_id, shape_id], "left").withColumn(
        "__ts", F.coalesce("__ts", F.array().cast("array<double>")))
    ts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.col("__ts"))))
    pieces = per.select(seg_id, shape_id, "x1", "y1", "x2", "y2", ts.alias("__ts")).select(
        seg_id, shape_id, "x1", "y1", "x2", "y2",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.size("__ts") - 2),
                                 lambda i: F.struct(F.col("__ts")[i].alias("a"), F.col("__ts")[i + 1].alias("b")))).alias(
            "__k", "__piece"))
    mid = (F.col("__piece.a") + F.col("__piece.b")) / 2
    seglen = F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    pieces = pieces.select(seg_id, shape_id, "__k", (F.col("x1") + mid * (F.col("x2") - F.col("x1"))).alias("__mx"),
                           (F.col("y1") + mid * (F.col("y2") - F.col("y1"))).alias("__my"),
                           ((F.col("__piece.b") - F.col("__piece.a")) * seglen).alias("__len"))
    # midpoint test against the piece's own shape only
    inside = point_in_polygons(pieces, [seg_id, shape_id, "__k"], "__mx", "__my",
                               shapes.select(F.col(shape_id).alias("__shape"), geom), "__shape", geom, cell, on_tol)
    kept = inside.where(F.col(shape_id) == F.col("__shape")).select(seg_id, shape_id, "__k")
    return pieces.join(kept, [seg_id, shape_id, "__k"]).groupBy(shape_id, seg_id).agg(F.sum("__len").alias("length"))


def line_segments(lines: DataFrame, id_col: str, geom: str = "geometry") -> DataFrame:
    """Segments of (multi)line geometries: (seg_id struct, id, x1, y1, x2, y2)."""
    e = edges(lines, id_col, geom)
    return e.select(F.struct(id_col, "part", "ring", "idx").alias("seg_id"), id_col, "x1", "y1", "x2", "y2")


def regular_grid(spark, lat0: float, lat1: float, lon0: float, lon1: float, step: float) -> DataFrame:
    """Lattice of points over a box at a fixed step (edges included), built from
    spark.range and integer arithmetic."""
    n_lat = int(math.floor((lat1 - lat0) / step + 1e-9)) + 1
    n_lon = int(math.floor((lon1 - lon0) / step + 1e-9)) + 1
    r = spark.range(n_lat * n_lon)
    return r.select(F.col("id").alias("point_id"), (F.lit(lat0) + F.floor(F.col("id") / n_lon) * step).alias("lat"),
                    (F.lit(lon0) + (F.col("id") % n_lon) * step).alias("lon"))
