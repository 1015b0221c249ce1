"""Rasters as cell tables.

A landed tile row holds a grid spec (x0, y0, dx, dy, n_rows, n_cols, nodata)
and its cells in row-major order, row 0 at the north edge. Exploding a tile
gives one row per cell keyed by (tile_id, row, col) with its centre; every
raster operation is then an equi join or aggregate on those keys, so work
spreads over cells rather than over whole images.

Cell (r, c) covers lon [x0 + c·dx, x0 + (c+1)·dx) and lat
(y0 − (r+1)·dy, y0 − r·dy]; its centre is (x0 + (c+½)·dx, y0 − (r+½)·dy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_COLS = ["tile_id", "x0", "y0", "dx", "dy", "n_rows", "n_cols", "nodata"]


def file_date(name: Column) -> Column:
    """Date in a raster file name: the first yyyy.MM.dd, else yyyy_MM_dd;
    null when neither matches or it is not a real date."""
    dotted = F.regexp_extract(name, r"(\d{4}\.\d{2}\.\d{2})", 1)
    under = F.regexp_extract(name, r"(\d{4}_\d{2}_\d{2})", 1)
    return F.when(dotted != "", F.try_to_date(dotted, "yyyy.MM.dd")).when(
        under != "", F.try_to_date(under, "yyyy_MM_dd"))


def catalog(tiles: DataFrame) -> DataFrame:
    """One row per landed file: hidden flag, date from the name, status
    ('hidden', 'no_date', 'ok') and whether it is a surplus copy of a day at
    the same position (a lower tile_id of the same date and position wins).
    Nothing is deleted."""
    c = tiles.select("tile_id", "file_name", "x0", "y0", F.col("file_name").startswith(".").alias("hidden"),
                     file_date(F.col("file_name")).alias("date"))
    c = c.withColumn("status", F.when(F.col("hidden"), "hidden").when(F.col("date").isNull(), "no_date").otherwise("ok"))
    first = c.where(F.col("status") == "ok").groupBy("date", "x0", "y0").agg(F.min("tile_id").alias("__first"))
    out = c.join(first, ["date", "x0", "y0"], "left")
    surplus = (F.col("status") == "ok") & (F.col("tile_id") != F.col("__first"))
    return out.select("tile_id", "file_name", "date", "hidden", "status", F.coalesce(surplus, F.lit(False)).alias("surplus"),
                      "x0", "y0")


def dated_files(tiles: DataFrame) -> DataFrame:
    """The dates that have a usable file, one row each, from file names alone."""
    return catalog(tiles).where(F.col("status") == "ok").select("date").distinct()


def usable_tiles(tiles: DataFrame) -> DataFrame:
    """Dated, visible, first copy per date and position; with the tile date."""
    cat = catalog(tiles).where((F.col("status") == "ok") & ~F.col("surplus")).select("tile_id", "date")
    return tiles.join(cat, "tile_id")


def explode_cells(tiles: DataFrame, extra: list[str] | None = None, invalid_negative: bool = False,
                  null_value: float | None = None) -> DataFrame:
    """One row per cell: (tile_id, *extra, row, col, lat, lon, value); value is
    null where it equals the tile's nodata (or is negative, or equals
    `null_value`, when asked). Tiles whose cell count differs from
    n_rows·n_cols give no rows."""
    extra = extra or []
    ok = tiles.where(F.size("cells") == F.col("n_rows") * F.col("n_cols"))
    ex = ok.select(*GRID_COLS, *extra, F.posexplode("cells").alias("__k", "__v"))
    row = (F.col("__k") / F.col("n_cols")).cast("int")
    col = (F.col("__k") % F.col("n_cols")).cast("int")
    v = F.col("__v").cast("double")
    bad = v == F.col("nodata")
    if invalid_negative:
        bad = bad | (v < 0)
    if null_value is not None:
        bad = bad | (v == null_value)
    return ex.select(
        "tile_id", *extra, row.alias("row"), col.alias("col"),
        (F.col("y0") - (row + 0.5) * F.col("dy")).alias("lat"),
        (F.col("x0") + (col + 0.5) * F.col("dx")).alias("lon"),
        F.when(bad, F.lit(None).cast("double")).otherwise(v).alias("value"),
        "x0", "y0", "dx", "dy", "n_rows", "n_cols")


def cell_centres(tiles: DataFrame) -> DataFrame:
    """Distinct centres (lat, lon) of all cells, from the tiles' headers alone: their
    number is that of the grid, however many days were landed on it."""
    grids = tiles.select("x0", "y0", "dx", "dy", "n_rows", "n_cols").distinct()
    rows = grids.select("*", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("row"))
    cells = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col"))
    return cells.select((F.col("y0") - (F.col("row") + 0.5) * F.col("dy")).alias("lat"),
                        (F.col("x0") + (F.col("col") + 0.5) * F.col("dx")).alias("lon")).distinct()


def assemble_tiles(cells: DataFrame, keys: list[str], extents: DataFrame, extent_keys: list[str], nodata: float) -> DataFrame:
    """Tiles from single cells, the inverse of `explode_cells`.

    `cells` has the keys and, on one grid for all, `grow`, `gcol` and `value`; a cell is
    given once. `extents` has, per `extent_keys` (some of the keys), the first row and column on that grid
    (`grow0`, `gcol0`), `n_rows`, `n_cols` and any columns to pass on. Returns a row per
    key that has cells, with `nodata` where the value is null or a cell is missing.
    """
    fill = F.lit(nodata).cast(cells.schema["value"].dataType)
    place = (F.col("grow") - F.col("grow0")) * F.col("n_cols") + F.col("gcol") - F.col("gcol0")
    own = F.struct(place.cast("int").alias("place"), F.coalesce("value", fill).alias("value"))
    found = cells.join(extents.select(*extent_keys, "grow0", "gcol0", "n_cols"), extent_keys).groupBy(*keys).agg(
        F.array_sort(F.collect_list(own)).alias("own"))
    # Each cell brings the gap before it; the last gap follows.
    before = F.transform("own", lambda c, i: F.concat(F.array_repeat(fill, c["place"] - F.when(i > 0, F.get("own", i - 1)["place"]).otherwise(-1) - 1),
                                                      F.array(c["value"])))
    rest = F.array_repeat(fill, (F.col("n_rows") * F.col("n_cols") - 1 - F.element_at("own", -1)["place"]).cast("int"))
    passed = [c for c in extents.columns if c not in ("grow0", "gcol0", *keys)]
    return found.join(extents, extent_keys).select(
        *keys, *passed, F.lit(nodata).alias("nodata"), F.concat(F.flatten(before), rest).alias("cells"))


def rain_cells(rain_tiles: DataFrame) -> DataFrame:
    """Cells of the usable daily rain files, nodata or negative masked."""
    return explode_cells(usable_tiles(rain_tiles), extra=["date"], invalid_negative=True)


def _tile_buckets(tiles: DataFrame, size: float) -> DataFrame:
    """Tile grid specs exploded to the bucket squares they overlap."""
    lat_lo = F.floor((F.col("y0") - F.col("n_rows") * F.col("dy")) / size)
    lat_hi = F.floor(F.col("y0") / size)
    lon_lo = F.floor(F.col("x0") / size)
    lon_hi = F.floor((F.col("x0") + F.col("n_cols") * F.col("dx")) / size)
    return tiles.select(*GRID_COLS, F.explode(F.sequence(lat_lo, lat_hi)).alias("__bi"), lon_lo.alias("__lo"),
                        lon_hi.alias("__hi")).select(
        *GRID_COLS, "__bi", F.explode(F.sequence("__lo", "__hi")).alias("__bj"))


def locate(points: DataFrame, tiles: DataFrame, lat: str, lon: str, keys: list[str], bucket: float = 1.0) -> DataFrame:
    """Tile and (row, col) of the cell containing each point; points outside
    every tile are dropped (join back with a left join to keep them). Tile
    metadata (no cells) is bucketed by degree square, so the lookup is an equi
    join; a point in several tiles takes the lowest tile_id."""
    meta = _tile_buckets(tiles.select(*GRID_COLS), bucket)
    p = points.withColumn("__bi", F.floor(F.col(lat) / bucket)).withColumn("__bj", F.floor(F.col(lon) / bucket))
    c = F.floor((F.col(lon) - F.col("x0")) / F.col("dx")).cast("int")
    r = F.floor((F.col("y0") - F.col(lat)) / F.col("dy")).cast("int")
    j = p.join(meta, ["__bi", "__bj"]).withColumn("row", r).withColumn("col", c)
    inside = (F.col("col") >= 0) & (F.col("col") < F.col("n_cols")) & (F.col("row") >= 0) & (F.col("row") < F.col("n_rows"))
    best = j.where(inside).groupBy(*keys).agg(F.min(F.struct("tile_id", "row", "col")).alias("__t"))
    return best.select(*keys, "__t.tile_id", "__t.row", "__t.col")


def sample(points: DataFrame, tiles: DataFrame, cells: DataFrame, lat: str, lon: str, keys: list[str],
           out: str) -> DataFrame:
    """Value of the cell containing each point (no interpolation), keyed by
    `keys`; null when no tile contains it or the cell is invalid. Every point
    row is kept."""
    loc = locate(points.select(*keys, lat, lon), tiles, lat, lon, keys)
    vals = loc.join(cells.select("tile_id", "row", "col", F.col("value").alias(out)), ["tile_id", "row", "col"], "left")
    return points.join(vals.select(*keys, out), keys, "left")


def mosaic(cells: DataFrame, north: float, west: float) -> DataFrame:
    """Global (grow, gcol) of each cell on one mosaic anchored at (west, north)."""
    grow = (F.round((F.lit(north) - F.col("y0")) / F.col("dy")).cast("int") + F.col("row")).alias("grow")
    gcol = (F.round((F.col("x0") - F.lit(west)) / F.col("dx")).cast("int") + F.col("col")).alias("gcol")
    return cells.select(grow, gcol, *[c for c in cells.columns if c not in ("grow", "gcol")])


def gradient_slope(grid: DataFrame, value: str = "value") -> DataFrame:
    """Gradient magnitude sqrt(gx² + gy²) on a (grow, gcol, value) grid with unit
    spacing: central differences inside, one-sided at the first and last index
    of the grid extent; null when the cell or a neighbour it needs is invalid
    or missing. Neighbours come from four equi joins on shifted keys."""
    g = grid.select("grow", "gcol", F.col(value).alias("z"))
    ext = g.agg(F.min("grow").alias("r0"), F.max("grow").alias("r1"), F.min("gcol").alias("c0"), F.max("gcol").alias("c1"))

    def shifted(dr: int, dc: int, name: str) -> DataFrame:
        return g.select((F.col("grow") - dr).alias("grow"), (F.col("gcol") - dc).alias("gcol"), F.col("z").alias(name))

    j = (g.join(shifted(0, 1, "e"), ["grow", "gcol"], "left").join(shifted(0, -1, "w"), ["grow", "gcol"], "left")
         .join(shifted(1, 0, "s"), ["grow", "gcol"], "left").join(shifted(-1, 0, "n"), ["grow", "gcol"], "left")
         .crossJoin(F.broadcast(ext)))

    def diff(lo_edge: Column, hi_edge: Column, nxt: str, prv: str) -> Column:
        return (F.when(lo_edge & hi_edge, F.lit(0.0))
                .when(lo_edge, F.col(nxt) - F.col("z"))
                .when(hi_edge, F.col("z") - F.col(prv))
                .otherwise((F.col(nxt) - F.col(prv)) / 2))

    gx = diff(F.col("gcol") == F.col("c0"), F.col("gcol") == F.col("c1"), "e", "w")
    gy = diff(F.col("grow") == F.col("r0"), F.col("grow") == F.col("r1"), "s", "n")
    slope = F.when(F.col("z").isNotNull(), F.sqrt(gx * gx + gy * gy))
    return j.select("grow", "gcol", F.col("z").alias(value), slope.alias("slope"))
