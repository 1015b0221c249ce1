"""Exact nearest-point search as bucketed equi joins.

Catalyst has no spatial index, and a cross join of two growing point sets is
quadratic. Instead both sides are hashed to square grid cells of side b; each
left point probes its own and the 8 surrounding cells. A best hit closer than b
is provably the global nearest (every point outside the 3×3 block is at least b
away), so ties are also settled exactly. Other points are far from most right
points. They search a pyramid of cells from the top: the distance to one point of
each cell bounds the answer from above, and only cells that reach within this
bound are opened. Left points are made distinct by coordinate first, so repeated
sites cost one search.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodlens.functions.geo import geodesic_km
from floodlens.session import checkpoint_dir


def _cells(lat: Column, lon: Column, b: float) -> tuple[Column, Column]:
    return F.floor(lat / F.lit(b)).cast("long"), F.floor(lon / F.lit(b)).cast("long")


def nearest_point(
    left: DataFrame,
    right: DataFrame,
    left_lat: str,
    left_lon: str,
    right_id: str,
    right_lat: str,
    right_lon: str,
    right_cols: list[str],
    metric: str = "deg2",
    initial_cell: float | None = None,
    distance_col: str = "d2",
) -> DataFrame:
    """For each distinct (left_lat, left_lon), the right row minimising the
    distance, ties to the lowest `right_id` (any orderable column, structs too).

    metric 'deg2' is the squared degree difference; 'geodesic_km' the WGS84
    ellipsoidal distance in km. For the geodesic metric a hit is accepted when
    it is closer than a lower bound of the distance to anything outside the
    probed 3×3 block (a degree of longitude shrinks with latitude, so the bound
    uses the cosine 10° poleward of the point, with a 10 % margin).

    Returns columns (left_lat, left_lon, distance_col, right_id, *right_cols)
    keyed by the left coordinates; join it back to the left rows on them.
    """
    if metric not in ("deg2", "geodesic_km"):
        raise ValueError(f"unknown metric {metric!r}")
    checkpoint_dir(left.sparkSession)
    pts = left.select(F.col(left_lat).alias("__qlat"), F.col(left_lon).alias("__qlon")).where(
        F.col("__qlat").isNotNull() & F.col("__qlon").isNotNull()).distinct()
    cand = right.select(F.col(right_id).alias("__rid"), F.col(right_lat).alias("__rlat"),
                        F.col(right_lon).alias("__rlon"), *[F.col(c).alias(f"__r_{c}") for c in right_cols]).where(
        F.col("__rlat").isNotNull() & F.col("__rlon").isNotNull())
    # Both sides are read by every level and by the sizing step: materialise
    # them once so their upstream plans (often aggregates) run a single time.
    pts, cand = pts.checkpoint(), cand.checkpoint()

    # One small aggregate sizes the grid: extent of both sides, count of candidates.
    s = (cand.agg(F.count(F.lit(1)).alias("n"), F.min("__rlat").alias("a"), F.max("__rlat").alias("b"),
                  F.min("__rlon").alias("c"), F.max("__rlon").alias("d"))
         .crossJoin(pts.agg(F.min("__qlat").alias("e"), F.max("__qlat").alias("f"),
                            F.min("__qlon").alias("g"), F.max("__qlon").alias("h")))).first()
    out_cols = [left_lat, left_lon, "d2", right_id, *right_cols]
    if not s or not s["n"] or s["e"] is None:
        types = dict(cand.dtypes)
        schema_df = pts.select(
            F.col("__qlat").alias(left_lat), F.col("__qlon").alias(left_lon), F.lit(None).cast("double").alias(distance_col),
            F.lit(None).cast(types["__rid"]).alias(right_id),
            *[F.lit(None).cast(types[f"__r_{c}"]).alias(c) for c in right_cols])
        return schema_df.limit(0)
    span = max(s["b"], s["f"]) - min(s["a"], s["e"])
    span = max(span, max(s["d"], s["h"]) - min(s["c"], s["g"]), 1e-9)
    area = max((s["b"] - s["a"]) * (s["d"] - s["c"]), 1e-12)
    b = initial_cell or max(2.0 * math.sqrt(area / s["n"]), span / 4096.0, 1e-9)

    columns = ["__rlat", "__rlon", "__rid", *[f"__r_{c}" for c in right_cols]]

    def exact(lat: Column, lon: Column) -> Column:
        if metric == "deg2":
            return F.pow(lat - F.col("__qlat"), 2) + F.pow(lon - F.col("__qlon"), 2)
        return geodesic_km("__qlat", "__qlon", lat, lon)

    def best(pairs: DataFrame) -> DataFrame:
        """The nearest right point per left point; row_number() == 1 is limited before the shuffle."""
        found = pairs.select("__qlat", "__qlon", F.struct(exact(F.col("__rlat"), F.col("__rlon")).alias("d2"), F.col("__rid").alias("rid"),
                                                          *[F.col(f"__r_{c}").alias(c) for c in right_cols]).alias("__best"))
        w = Window.partitionBy("__qlat", "__qlon").orderBy(F.col("__best.d2"), F.col("__best.rid"))
        return found.withColumn("__k", F.row_number().over(w)).where(F.col("__k") == 1).drop("__k")

    lat_cell, lon_cell = _cells(F.col("__qlat"), F.col("__qlon"), b)
    probes = pts.select("__qlat", "__qlon", F.explode(F.transform(
        F.array(*[F.lit(i) for i in range(9)]), lambda k: F.struct((lat_cell + F.floor(k / 3) - 1).cast("long").alias("i"),
                                                                   (lon_cell + k % 3 - 1).cast("long").alias("j")))).alias("__cell"))
    rlat_cell, rlon_cell = _cells(F.col("__rlat"), F.col("__rlon"), b)
    cells = cand.withColumn("__cell", F.struct(rlat_cell.alias("i"), rlon_cell.alias("j")))
    safe = F.lit(b * b) if metric == "deg2" else F.lit(0.9 * 110.5 * b) * F.cos(F.radians(F.least(F.abs(F.col("__qlat")) + 10.0, F.lit(89.0))))
    near = best(probes.join(cells, "__cell")).where(F.col("__best.d2") < safe).checkpoint()
    far = pts.join(near, ["__qlat", "__qlon"], "left_anti").checkpoint()
    if not far.isEmpty():
        near = near.unionByName(best(_open_cells(far, cells, exact, metric).join(cells.select("__cell", *columns), "__cell")))
    return near.select(
        F.col("__qlat").alias(left_lat), F.col("__qlon").alias(left_lon), F.col("__best.d2").alias(distance_col),
        F.col("__best.rid").alias(right_id), *[F.col(f"__best.{c}").alias(c) for c in right_cols])


TOP_CELLS = 64  # met by every far point
WIDER = 4  # cells of one level on a side of the next


def _open_cells(far: DataFrame, cells: DataFrame, exact: Callable[[Column, Column], Column], metric: str) -> DataFrame:
    """The grid cells that may hold the nearest right point of each far point."""
    # Every cell keeps its extent and one of its points. Each level has fewer cells.
    levels = [cells.groupBy("__cell").agg(F.min("__rlat").alias("s"), F.max("__rlat").alias("n"), F.min("__rlon").alias("w"), F.max("__rlon").alias("e"),
                                          F.min(F.struct("__rlat", "__rlon")).alias("one")).checkpoint()]
    parent = F.struct(F.floor(F.col("__cell.i") / WIDER).alias("i"), F.floor(F.col("__cell.j") / WIDER).alias("j"))
    while levels[-1].count() > TOP_CELLS:
        levels.append(levels[-1].groupBy(parent.alias("__cell")).agg(
            F.min("s").alias("s"), F.max("n").alias("n"), F.min("w").alias("w"), F.max("e").alias("e"), F.min("one").alias("one")).checkpoint())
    up = F.greatest(F.col("s") - F.col("__qlat"), F.col("__qlat") - F.col("n"), F.lit(0.0))
    across = F.greatest(F.col("w") - F.col("__qlon"), F.col("__qlon") - F.col("e"), F.lit(0.0))
    if metric == "deg2":
        least = up * up + across * across
    else:
        # A degree of latitude is over 110.5 km; a difference of longitude spans least where both points are nearest a pole.
        shrink = F.cos(F.radians(F.greatest(F.abs("__qlat"), F.abs("s"), F.abs("n"))))
        around = 360.0 - F.greatest(F.abs(F.col("__qlon") - F.col("w")), F.abs(F.col("__qlon") - F.col("e")))
        least = F.greatest(110.5 * up, 2 * 6356 * 0.99 * shrink * F.sin(F.radians(F.greatest(F.least(across, around), F.lit(0.0)) / 2)))
    pairs = far.crossJoin(F.broadcast(levels[-1]))
    for finer in [*reversed(levels[:-1]), None]:
        bound = F.min(exact(F.col("one.__rlat"), F.col("one.__rlon"))).over(Window.partitionBy("__qlat", "__qlon"))
        pairs = pairs.withColumn("bound", bound).where(least <= F.col("bound") * (1 + 1e-9)).select("__qlat", "__qlon", "__cell")
        if finer is not None:
            pairs = pairs.withColumnRenamed("__cell", "__parent").join(finer.withColumn("__parent", parent), "__parent").drop("__parent").checkpoint()
    return pairs


def attach_nearest(left: DataFrame, nearest: DataFrame, left_lat: str, left_lon: str) -> DataFrame:
    """Left-join the per-coordinate nearest result back to the left rows."""
    return left.join(nearest, [left_lat, left_lon], "left")
