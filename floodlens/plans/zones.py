"""Zone (state and watershed) jobs: axis repair, validity, box selection,
point-in-polygon joins, zonal raster statistics and river density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlens.functions.geo import mercator_x, mercator_y
from floodlens.functions.rules import nan_as_null
from floodlens.operators import geometry as geo
from floodlens.operators import raster, series
from floodlens.plans import history
from floodlens.session import checkpoint_dir, output_dir
from floodlens.sources.geojson import read_geojson, write_geojson
from floodlens.sources.tables import read_table

# Selection box for zones (degrees, closed): lon 68–75, lat 20–24.5.
ZONE_BOX = (68.0, 75.0, 20.0, 24.5)


def fixed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.fix_axes(read_table(spark, data_dir, "zones"))


def zones_fixed_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone geometries stored latitude-first repaired by swapping axes, with bounds."""
    return fixed_zones(spark, data_dir).select("zone_id", "swapped", "geometry", "min_x", "max_x", "min_y", "max_y")


def valid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of each repaired zone polygon with the first failing test."""
    return geo.validity(fixed_zones(spark, data_dir))


def valid_zone_layer(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """Repaired zones that pass every validity test, optionally of one kind.

    The layer is checkpointed to the shared checkpoint folder: later steps
    reuse it as a leaf instead of re-running the validity self-join in every
    branch of their plans."""
    checkpoint_dir(spark)
    z = fixed_zones(spark, data_dir)
    ok = geo.validity(z).where("valid").select("zone_id")
    z = z.join(ok, "zone_id", "left_semi")
    z = z.where(F.col("kind") == kind) if kind else z
    return z.checkpoint()


def zones_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid zones that share at least one point with the closed box (whole zones)."""
    return zones_touching_box(valid_zone_layer(spark, data_dir))


def zones_touching_box(z: DataFrame, box: tuple[float, float, float, float] = ZONE_BOX) -> DataFrame:
    """Zones of layer `z` sharing a point with the closed box (x0, x1, y0, y1):
    a vertex in the box, an edge meeting a box edge, or the box inside."""
    x0, x1, y0, y1 = box
    verts = z.select("zone_id", F.explode(geo.all_vertices(F.col("geometry"))).alias("v"))
    vertex_in = verts.where(F.col("v.x").between(x0, x1) & F.col("v.y").between(y0, y1)).select("zone_id")
    box_edges = [(x0, y0, x1, y0), (x1, y0, x1, y1), (x1, y1, x0, y1), (x0, y1, x0, y0)]
    e = geo.edges(z, "zone_id")
    crossing = None
    for bx1, by1, bx2, by2 in box_edges:
        hit = e.where(geo.segments_touch(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
                                         F.lit(bx1), F.lit(by1), F.lit(bx2), F.lit(by2))).select("zone_id")
        crossing = hit if crossing is None else crossing.unionByName(hit)
    corner = z.sparkSession.createDataFrame([(0, x0, y0)], "k int, x double, y double")
    box_inside = geo.point_in_polygons(corner, ["k"], "x", "y", z.select("zone_id", "geometry"), "zone_id").select("zone_id")
    keep = vertex_in.unionByName(crossing).unionByName(box_inside).distinct()
    return z.join(keep, "zone_id", "left_semi").select("zone_id", "name", "kind")


def _located_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def places_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places matched to state zones under 'within' (interior) and 'intersects'
    (interior or boundary)."""
    states = valid_zone_layer(spark, data_dir, "state").select("zone_id", "geometry")
    hits = geo.point_in_polygons(_located_places(spark, data_dir), ["place_id"], "lon", "lat", states, "zone_id")
    within = hits.where("inside").select("place_id", "zone_id", F.lit("within").alias("predicate"))
    inter = hits.select("place_id", "zone_id", F.lit("intersects").alias("predicate"))
    return within.unionByName(inter)


def assign_watershed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place in every watershed containing it (or on its edge); a place in
    none goes to the watershed with the nearest ring edge in EPSG:3857."""
    ws = valid_zone_layer(spark, data_dir, "watershed").select("zone_id", "geometry")
    places = _located_places(spark, data_dir).select("place_id", "lat", "lon")
    hits = geo.point_in_polygons(places, ["place_id"], "lon", "lat", ws, "zone_id")
    inside = hits.select("place_id", "zone_id", F.lit("inside").alias("how"), F.lit(0.0).alias("distance_m"))
    rest = places.join(hits.select("place_id"), "place_id", "left_anti").select(
        "place_id", mercator_x("lon").alias("mx"), mercator_y("lat").alias("my"))
    segs = geo.edges(ws.select("zone_id", geo.project_geometry(F.col("geometry")).alias("geometry")), "zone_id").select(
        F.struct("zone_id", "part", "ring", "idx").alias("sid"), "x1", "y1", "x2", "y2")
    near = geo.nearest_segment(rest, ["place_id"], "mx", "my", segs, "sid")
    nearest = near.select("place_id", F.col("sid.zone_id").alias("zone_id"), F.lit("nearest").alias("how"),
                          F.col("distance").alias("distance_m"))
    return inside.unionByName(nearest)


def station_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations (lowest position) in each valid state or on its boundary."""
    stations = history.station_positions(read_table(spark, data_dir, "rain_daily"))
    states = valid_zone_layer(spark, data_dir, "state").select("zone_id", "name", "geometry")
    hits = geo.point_in_polygons(stations, ["station_id"], "lon", "lat", states.select("zone_id", "geometry"), "zone_id")
    return hits.join(states.select("zone_id", F.col("name").alias("state")), "zone_id").select("station_id", "state")


def state_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean station rain per state from the stations located inside it."""
    m = history.merged_history(spark, data_dir).where(F.col("rain_mm").isNotNull()).select("station_id", "date", "rain_mm")
    j = m.join(station_states(spark, data_dir), "station_id")
    return j.groupBy("state", "date").agg(F.avg("rain_mm").alias("mean_rain_mm"), F.count(F.lit(1)).alias("stations"))


def zone_areas(zones: DataFrame) -> DataFrame:
    """Projected area (m²) per zone: outer rings minus holes."""
    r = geo.rings(zones.select("zone_id", geo.project_geometry(F.col("geometry")).alias("geometry")), "zone_id")
    a = F.abs(geo.ring_area(F.col("verts")))
    return r.groupBy("zone_id").agg(F.sum(F.when(F.col("ring") == 0, a).otherwise(-a)).alias("area_m2"))


def river_density_frame(zones: DataFrame, rivers: DataFrame) -> DataFrame:
    pz = zones.select("zone_id", geo.project_geometry(F.col("geometry")).alias("geometry"))
    pr = rivers.select("river_id", geo.project_geometry(F.col("geometry")).alias("geometry"))
    segs = geo.line_segments(pr, "river_id")
    lengths = geo.clip_lengths(segs, "seg_id", pz, "zone_id").groupBy("zone_id").agg(F.sum("length").alias("__len"))
    areas = zone_areas(zones)
    out = areas.join(lengths, "zone_id", "left").select(
        "zone_id", F.coalesce("__len", F.lit(0.0)).alias("river_length_m"), "area_m2")
    return out.withColumn("density", F.when(F.col("river_length_m") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("river_length_m"), F.col("area_m2"))))


def river_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """River length inside each valid zone over its area, both in EPSG:3857."""
    return river_density_frame(valid_zone_layer(spark, data_dir), read_table(spark, data_dir, "rivers"))


def cell_zone_map(tiles: DataFrame, zones: DataFrame, predicate: str = "intersects") -> DataFrame:
    """Cell centres (lat, lon) of the tiles' grids matched to zones, once per grid: the
    daily cell table then joins this map on the centre (an equi join)."""
    hits = geo.point_in_polygons(raster.cell_centres(tiles), ["lat", "lon"], "lon", "lat", zones.select("zone_id", "geometry"), "zone_id")
    if predicate == "within":
        hits = hits.where("inside")
    return hits.select("lat", "lon", "zone_id")


def rain_cells_in_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain cells whose centre lies in a state or on its boundary."""
    tiles = read_table(spark, data_dir, "rain_tiles")
    cells = raster.rain_cells(tiles)
    m = cell_zone_map(tiles, valid_zone_layer(spark, data_dir, "state")).select("lat", "lon").distinct()
    return cells.join(m, ["lat", "lon"], "left_semi").select("tile_id", "date", "row", "col", "lat", "lon", "value")


def zone_date_spine(zones: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per zone and date that has cells. The distinct dates form one
    small array (bounded by the calendar span, not by the data volume) that
    each zone explodes; no join of two growing tables."""
    dates = cells.agg(F.array_sort(F.collect_set("date")).alias("__dates"))
    return zones.select("zone_id").crossJoin(F.broadcast(dates)).select("zone_id", F.explode("__dates").alias("date"))


def zonal_rain(tiles: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean rain and valid cells of each zone for every date with files."""
    m = cell_zone_map(tiles, zones)
    stats = raster.rain_cells(tiles).join(m, ["lat", "lon"]).groupBy("zone_id", "date").agg(
        F.avg("value").alias("__m"), F.count("value").alias("valid_cells"))
    spine = zone_date_spine(zones, raster.dated_files(tiles))
    return spine.join(stats, ["zone_id", "date"], "left").select(
        "zone_id", "date", F.coalesce("__m", F.lit(0.0)).alias("mean_mm"),
        F.coalesce("valid_cells", F.lit(0)).cast("long").alias("valid_cells"))


def zonal_rain_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily raster rain of each valid watershed for every date with files."""
    return zonal_rain(read_table(spark, data_dir, "rain_tiles"), valid_zone_layer(spark, data_dir, "watershed"))


def terrain_band(spark: SparkSession, data_dir: str, band: str) -> DataFrame:
    return read_table(spark, data_dir, "terrain_tiles").where(F.col("band") == band)


def zonal_river_fraction(spark: SparkSession, data_dir: str, near: float = 0.01) -> DataFrame:
    """Share of each watershed's valid river-distance cells closer than `near`."""
    ws = valid_zone_layer(spark, data_dir, "watershed")
    tiles = terrain_band(spark, data_dir, "river_distance")
    s = raster.explode_cells(tiles).join(cell_zone_map(tiles, ws), ["lat", "lon"]).groupBy("zone_id").agg(
        F.count("value").alias("valid_cells"), F.count_if(F.col("value") < near).alias("near_cells"))
    out = ws.select("zone_id").join(s, "zone_id", "left").select(
        "zone_id", F.coalesce("near_cells", F.lit(0)).cast("long").alias("near_cells"),
        F.coalesce("valid_cells", F.lit(0)).cast("long").alias("valid_cells"))
    return out.withColumn("fraction", F.when(F.col("valid_cells") > 0, F.col("near_cells") / F.col("valid_cells")).otherwise(0.0))


def watershed_features(spark: SparkSession, data_dir: str, ws: DataFrame | None = None) -> DataFrame:
    """Raw watershed features: mean daily rain, mean elevation and river
    distance of its cells, and river density."""
    ws = ws if ws is not None else valid_zone_layer(spark, data_dir, "watershed")
    rain = zonal_rain(read_table(spark, data_dir, "rain_tiles"), ws).groupBy("zone_id").agg(
        F.avg("mean_mm").alias("mean_rain_mm"))
    feats = ws.select("zone_id").join(rain, "zone_id", "left")
    for band, name in [("elevation", "elevation_m"), ("river_distance", "river_distance")]:
        tiles = terrain_band(spark, data_dir, band)
        means = raster.explode_cells(tiles).join(cell_zone_map(tiles, ws), ["lat", "lon"]).groupBy("zone_id").agg(F.avg("value").alias(name))
        feats = feats.join(means, "zone_id", "left")
    dens = river_density_frame(ws, read_table(spark, data_dir, "rivers")).select("zone_id", "density")
    return feats.join(dens, "zone_id", "left")


def minmax_scale(df: DataFrame, cols: dict[str, str], invert: set[str] = frozenset()) -> DataFrame:
    """(x − min)/(max − min) over non-null values; null when x is null or
    max = min; names in `invert` give one minus that."""
    bounds = df.agg(*[x for c in cols for x in (F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}"))])
    out = df.crossJoin(F.broadcast(bounds))
    scaled = []
    for c, name in cols.items():
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        v = F.when(hi > lo, (F.col(c) - lo) / (hi - lo))
        scaled.append((F.lit(1.0) - v if c in invert else v).alias(name))
    return out.select(*[c for c in df.columns], *scaled)


SCALED = {"mean_rain_mm": "mean_rain_scaled", "elevation_m": "elevation_scaled",
          "river_distance": "river_distance_scaled", "density": "density_scaled"}


def watershed_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watershed features scaled to 0–1; near rivers scores high."""
    f = minmax_scale(watershed_features(spark, data_dir), SCALED, invert={"river_distance"})
    return f.select("zone_id", *SCALED.values())


def watershed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each valid watershed touching the study box: raw zonal rain,
    terrain means and river density, and their min-max scaled forms."""
    ws_all = valid_zone_layer(spark, data_dir, "watershed")
    box = zones_touching_box(ws_all).select("zone_id", "name")
    ws = ws_all.join(box.select("zone_id"), "zone_id", "left_semi").checkpoint()
    f = minmax_scale(watershed_features(spark, data_dir, ws), SCALED, invert={"river_distance"})
    return box.join(f, "zone_id")


def flood_event_days_frame(disasters: DataFrame, states: DataFrame, aliases: dict[str, str] | None,
                           ignore_case: bool) -> DataFrame:
    """Distinct (date, state) of flood records whose location names the state.

    Substring matching is an equi join: every substring of the location whose
    length equals some state-name length is generated and joined to the names,
    so the join stays an equi join however many records and states there are."""
    from floodlens.functions.rules import event_date

    ev = disasters.where((F.col("disaster_type") == "Flood") & F.col("location").isNotNull()).select(
        event_date("start_year", "start_month", "start_day").alias("date"), "location").where(F.col("date").isNotNull())
    loc = F.col("location")
    for old, new in (aliases or {}).items():
        loc = F.replace(loc, F.lit(old), F.lit(new))
    if ignore_case:
        loc = F.lower(loc)
    ev = ev.select("date", loc.alias("loc")).distinct()
    names = states.where(F.col("name").isNotNull()).select(F.col("name").alias("state"))
    names = names.withColumn("__key", F.lower("state") if ignore_case else F.col("state")).withColumn(
        "__len", F.length("__key"))
    lens = names.agg(F.min("__len").alias("lo"), F.max("__len").alias("hi"))
    subs = ev.crossJoin(F.broadcast(lens)).select(
        "date", "loc", F.explode(F.sequence("lo", "hi")).alias("__len")).where(F.col("__len") <= F.length("loc"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("loc") - F.col("__len") + 1),
                         lambda i: F.substring(F.col("loc"), i, F.col("__len")))
    subs = subs.select("date", "__len", F.explode(pieces).alias("__key"))
    return subs.join(names, ["__key", "__len"]).select("date", "state").distinct()


# Old state names found in disaster locations and their current names.
STATE_ALIASES = {"Odrasa": "Odrana", "Uttarachal": "Uttarvan"}


def flood_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (date, state) flood days from the disaster catalogue."""
    states = read_table(spark, data_dir, "zones").where(F.col("kind") == "state")
    return flood_event_days_frame(read_table(spark, data_dir, "disasters"), states, STATE_ALIASES, ignore_case=False)


FLOOD_EVENT_DAYS_SQL = """
with e as (select try_strptime(format('{:04d}-{:02d}-{:02d}', start_year, coalesce(start_month, 1), coalesce(start_day, 1)), '%Y-%m-%d')::date as date,
  replace(replace(location, 'Odrasa', 'Odrana'), 'Uttarachal', 'Uttarvan') loc from disasters
  where disaster_type = 'Flood' and location is not null)
select distinct e.date, z.name as state from e join zones z on z.kind = 'state' and z.name is not null and contains(e.loc, z.name)
where e.date is not null
"""


ZONES_FIXED_AXES_SQL = """
with z as (select zone_id, geometry,
  coalesce(list_bool_and(list_transform(flatten(flatten(geometry.parts)), lambda v: v.x < v.y)), false) as swapped from zones),
g as (select zone_id, swapped, case when swapped then {'kind': geometry.kind, 'parts': list_transform(geometry.parts,
    lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {'x': v.y, 'y': v.x})))} else geometry end as geometry from z)
select zone_id, swapped, geometry,
  list_min(list_transform(flatten(flatten(geometry.parts)), lambda v: v.x)) as min_x,
  list_max(list_transform(flatten(flatten(geometry.parts)), lambda v: v.x)) as max_x,
  list_min(list_transform(flatten(flatten(geometry.parts)), lambda v: v.y)) as min_y,
  list_max(list_transform(flatten(flatten(geometry.parts)), lambda v: v.y)) as max_y from g
"""


def _orient_sql(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


VALID_ZONES_SQL = f"""
with g as ({ZONES_FIXED_AXES_SQL}),
p as (select zone_id, geometry, unnest(range(len(geometry.parts))) as pi from g),
r as (select zone_id, pi, unnest(range(len(geometry.parts[pi + 1]))) as ri, geometry.parts[pi + 1] as part from p),
v as (select zone_id, pi, ri, part[ri + 1] as verts from r),
rc as (select zone_id,
    bool_or(len(verts) = 0 or verts[1] != verts[len(verts)]) as unclosed,
    bool_or(len(verts) < 4) as short,
    bool_or(coalesce(list_sum(list_transform(range(len(verts)), lambda i: verts[i + 1].x * verts[(i + 1) % len(verts) + 1].y
      - verts[(i + 1) % len(verts) + 1].x * verts[i + 1].y)), 0) = 0) as empty
  from v group by zone_id),
ed as (select zone_id, pi, ri, len(verts) as n, unnest(range(len(verts) - 1)) as idx, verts from v where len(verts) >= 2),
e as (select zone_id, pi, ri, n, idx, verts[idx + 1].x x1, verts[idx + 1].y y1, verts[idx + 2].x x2, verts[idx + 2].y y2 from ed),
o as (select a.zone_id,
    {_orient_sql('a.x1', 'a.y1', 'a.x2', 'a.y2', 'b.x1', 'b.y1')} o1, {_orient_sql('a.x1', 'a.y1', 'a.x2', 'a.y2', 'b.x2', 'b.y2')} o2,
    {_orient_sql('b.x1', 'b.y1', 'b.x2', 'b.y2', 'a.x1', 'a.y1')} o3, {_orient_sql('b.x1', 'b.y1', 'b.x2', 'b.y2', 'a.x2', 'a.y2')} o4,
    greatest(a.x1, a.x2) >= least(b.x1, b.x2) and greatest(b.x1, b.x2) >= least(a.x1, a.x2)
      and greatest(a.y1, a.y2) >= least(b.y1, b.y2) and greatest(b.y1, b.y2) >= least(a.y1, a.y2) as overlap
  from e a join e b on a.zone_id = b.zone_id and a.pi = b.pi and (a.ri < b.ri or (a.ri = b.ri and a.idx < b.idx))
  where not (a.ri = b.ri and (b.idx - a.idx = 1 or (a.idx = 0 and b.idx = a.n - 2)))),
x as (select distinct zone_id from o where case when o1 = 0 and o2 = 0 and o3 = 0 and o4 = 0 then overlap
  else o1 * o2 <= 0 and o3 * o4 <= 0 end),
reason as (select g.zone_id, case when g.geometry.kind not in ('Polygon', 'MultiPolygon') then 'kind'
    when coalesce(rc.unclosed, false) then 'unclosed' when coalesce(rc.short, false) then 'short'
    when coalesce(rc.empty, false) then 'empty' when x.zone_id is not null then 'crossing' end as reason
  from g left join rc on g.zone_id = rc.zone_id left join x on g.zone_id = x.zone_id)
select zone_id, reason is null as valid, reason from reason
"""


ZONES_IN_BOX_SQL = f"""
with vz as ({VALID_ZONES_SQL}),
g as (select f.zone_id, f.geometry from ({ZONES_FIXED_AXES_SQL}) f join vz on f.zone_id = vz.zone_id where vz.valid),
p as (select zone_id, geometry, unnest(range(len(geometry.parts))) as pi from g),
r as (select zone_id, pi, unnest(range(len(geometry.parts[pi + 1]))) as ri, geometry.parts[pi + 1] as part from p),
v as (select zone_id, pi, ri, part[ri + 1] as verts from r),
ed as (select zone_id, pi, unnest(range(len(verts) - 1)) as idx, verts from v where len(verts) >= 2),
e as (select zone_id, pi, verts[idx + 1].x x1, verts[idx + 1].y y1, verts[idx + 2].x x2, verts[idx + 2].y y2 from ed),
vin as (select distinct zone_id from e where (x1 between 68 and 75 and y1 between 20 and 24.5)
  or (x2 between 68 and 75 and y2 between 20 and 24.5)),
box as (select * from (values (68.0, 20.0, 75.0, 20.0), (75.0, 20.0, 75.0, 24.5), (75.0, 24.5, 68.0, 24.5),
  (68.0, 24.5, 68.0, 20.0)) t(bx1, by1, bx2, by2)),
o as (select e.zone_id,
    {_orient_sql('x1', 'y1', 'x2', 'y2', 'bx1', 'by1')} o1, {_orient_sql('x1', 'y1', 'x2', 'y2', 'bx2', 'by2')} o2,
    {_orient_sql('bx1', 'by1', 'bx2', 'by2', 'x1', 'y1')} o3, {_orient_sql('bx1', 'by1', 'bx2', 'by2', 'x2', 'y2')} o4,
    greatest(x1, x2) >= least(bx1, bx2) and greatest(bx1, bx2) >= least(x1, x2)
      and greatest(y1, y2) >= least(by1, by2) and greatest(by1, by2) >= least(y1, y2) as overlap from e, box),
cr as (select distinct zone_id from o where case when o1 = 0 and o2 = 0 and o3 = 0 and o4 = 0 then overlap
  else o1 * o2 <= 0 and o3 * o4 <= 0 end),
par as (select zone_id, pi,
    sum(case when (y1 > 20) != (y2 > 20) and 68 < x1 + (20 - y1) * (x2 - x1) / (y2 - y1) then 1 else 0 end) % 2 = 1 as odd,
    bool_or(abs({_orient_sql('x1', 'y1', 'x2', 'y2', '68.0', '20.0')}) <= 1e-9 * sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
      and 68 between least(x1, x2) - 1e-9 and greatest(x1, x2) + 1e-9
      and 20 between least(y1, y2) - 1e-9 and greatest(y1, y2) + 1e-9) as onb
  from e group by zone_id, pi),
cin as (select zone_id from par group by zone_id having bool_or(odd) or bool_or(onb)),
keep as (select zone_id from vin union select zone_id from cr union select zone_id from cin)
select z.zone_id, z.name, z.kind from zones z where z.zone_id in (select zone_id from keep)
  and z.zone_id in (select zone_id from g)
"""


# ---------------------------------------------------------------- rules and rain per zone

def flood_rule_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each flood rule, applied to the stations of a state, matches the
    state's recorded flood days."""
    day = F.date_format("date", "yyyyMMdd").cast("int").alias("date")
    recorded = flood_event_days(spark, data_dir).select("state", day, F.lit(True).alias("recorded"))
    labels = history.flood_label_presets(spark, data_dir)
    warned = labels.join(station_states(spark, data_dir).distinct(), "station_id").groupBy("state", "date").agg(
        *[F.max(c).alias(c) for c in history.PRESET_LABEL_COLUMNS])
    days = warned.join(recorded, ["state", "date"], "left").withColumn("recorded", F.coalesce("recorded", F.lit(False)))
    counts = [F.struct(
        F.lit(c.removesuffix("_label")).alias("rule"), F.count_if((F.col(c) == 1) & F.col("recorded")).alias("hits"),
        F.count_if((F.col(c) == 0) & F.col("recorded")).alias("misses"),
        F.count_if((F.col(c) == 1) & ~F.col("recorded")).alias("false_alarms"),
        F.count_if((F.col(c) == 0) & ~F.col("recorded")).alias("quiet_days")) for c in history.PRESET_LABEL_COLUMNS]
    skill = days.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
    hits, misses, alarms = F.col("hits"), F.col("misses"), F.col("false_alarms")
    skill = skill.select("*", F.try_divide(hits, hits + misses).alias("recall"), F.try_divide(hits, hits + alarms).alias("precision"),
                         F.try_divide(hits, hits + misses + alarms).alias("csi"))
    order = Window.orderBy(F.col("csi").desc_nulls_last(), "rule")
    return skill.withColumn("rank", F.row_number().over(order))


def monthly_tiles(tiles: DataFrame) -> DataFrame:
    """The usable monthly rain files with their year and month: visible, whole, dated by
    name, and the first of several for one month and place."""
    tiles = tiles.where(~F.col("file_name").startswith(".") & (F.size("cells") == F.col("n_rows") * F.col("n_cols")))
    stamp = F.regexp_extract("file_name", r"(\d{4}[._](0[1-9]|1[0-2]))", 1)
    tiles = tiles.withColumns({"year": F.substring(stamp, 1, 4).try_cast("int"), "month": F.substring(stamp, 6, 2).try_cast("int")})
    return series.first_per_key(tiles.where(F.col("month").isNotNull()), ["year", "month", "x0", "y0"], [F.col("tile_id")])


def zone_rain_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and range over the years of each watershed's rain in each
    calendar month, from the monthly rain rasters.

    Cell centres are matched to watersheds once per grid, not once per month."""
    tiles = monthly_tiles(read_table(spark, data_dir, "rain_month_tiles"))
    watersheds = valid_zone_layer(spark, data_dir, "watershed")
    centres = cell_zone_map(tiles, watersheds)
    cells = raster.explode_cells(tiles, ["year", "month"], invalid_negative=True).withColumn("value", nan_as_null("value"))
    yearly = cells.where(F.col("value").isNotNull()).join(centres, ["lat", "lon"]).groupBy("zone_id", "month", "year").agg(
        F.avg("value").alias("mm"))
    stats = yearly.groupBy("zone_id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("mm").alias("mean_mm"), F.stddev_samp("mm").alias("stddev_mm"),
        F.min("mm").alias("min_mm"), F.max("mm").alias("max_mm"))
    months = watersheds.select("zone_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return months.join(stats, ["zone_id", "month"], "left").select(
        "zone_id", "month", F.coalesce("years", F.lit(0)).alias("years"), "mean_mm", "stddev_mm", "min_mm", "max_mm")


def clip_monthly_rain(tiles: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly rain of each zone as rasters of the zone's own extent.

    A zone's cells are all grid cells with their centre inside it or on its boundary. One
    row per zone and month in which a file covers any of them; cells outside the zone,
    without a valid value or without a file hold the nodata value -9999."""
    tiles = monthly_tiles(tiles).checkpoint()
    west, north = tiles.agg(F.min("x0"), F.max("y0")).first()
    cells = raster.explode_cells(tiles, ["year", "month"], invalid_negative=True).withColumn("value", nan_as_null("value").cast("float"))
    cells = raster.mosaic(cells, north or 0.0, west or 0.0)
    # A cell's place on the grid is the same in every month.
    places = raster.mosaic(raster.explode_cells(tiles.dropDuplicates(["x0", "y0", "dx", "dy", "n_rows", "n_cols"])), north or 0.0, west or 0.0)
    places = places.join(cell_zone_map(tiles, zones), ["lat", "lon"]).select(
        "zone_id", "grow", "gcol", "dx", "dy", (F.col("x0") + F.col("col") * F.col("dx")).alias("x"), (F.col("y0") - F.col("row") * F.col("dy")).alias("y")).checkpoint()
    extents = places.groupBy("zone_id").agg(
        F.min("grow").alias("grow0"), F.min("gcol").alias("gcol0"), F.min("x").alias("x0"), F.max("y").alias("y0"), F.min("dx").alias("dx"),
        F.min("dy").alias("dy"), (F.max("grow") - F.min("grow") + 1).alias("n_rows"), (F.max("gcol") - F.min("gcol") + 1).alias("n_cols"))
    own = cells.select("year", "month", "grow", "gcol", "value").join(places.select("zone_id", "grow", "gcol").distinct(), ["grow", "gcol"])
    return raster.assemble_tiles(own, ["zone_id", "year", "month"], extents, ["zone_id"], -9999.0)


def state_rain_rasters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly rain rasters clipped and cropped to each state. They are written as a tile
    table to `out_dir` (by default a new folder in the checkpoint folder) and read back."""
    out_dir = output_dir(spark, "state-rain", out_dir)
    clip_monthly_rain(read_table(spark, data_dir, "rain_month_tiles"), valid_zone_layer(spark, data_dir, "state")).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


LAYER_PROPERTIES = "layer string, feature_id long, name string, waterway string, density double"


def layer_features(zones: DataFrame, rivers: DataFrame) -> DataFrame:
    """Features of the layers state, watershed and river: valid zones with their river
    density, and natural waterways with finite coordinates."""
    density = river_density_frame(zones, rivers).select("zone_id", "density")
    areas = zones.join(density, "zone_id", "left").select(
        F.col("kind").alias("layer"), F.col("zone_id").alias("feature_id"), "name", F.lit(None).cast("string").alias("waterway"), "density", "geometry")
    finite = F.forall(geo.all_vertices(F.col("geometry")), lambda v: F.coalesce((F.abs(v["x"]) < float("inf")) & (F.abs(v["y"]) < float("inf")), F.lit(False)))
    lines = rivers.where(F.col("waterway").isin("river", "stream", "canal") & F.col("geometry.kind").isin("LineString", "MultiLineString") & finite)
    return areas.where(F.col("layer").isin("state", "watershed")).unionByName(lines.select(
        F.lit("river").alias("layer"), F.col("river_id").alias("feature_id"), "name", "waterway", F.lit(None).cast("double").alias("density"), "geometry"))


def map_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish states, watersheds and rivers as map layers and load them again.

    Each layer becomes `out_dir`/<layer>.geojson, and its attributes the CSV table
    `out_dir`/<layer> (by default in a new folder in the checkpoint folder)."""
    out_dir = output_dir(spark, "layers", out_dir)
    features = layer_features(valid_zone_layer(spark, data_dir), read_table(spark, data_dir, "rivers")).checkpoint()
    loaded = []
    for layer in ("state", "watershed", "river"):
        own = features.where(F.col("layer") == layer)
        own.drop("geometry").write.csv(f"{out_dir}/{layer}", header=True, escape='"')
        write_geojson(own, f"{out_dir}/{layer}.geojson", "feature_id")
        loaded.append(read_geojson(spark, f"{out_dir}/{layer}.geojson", LAYER_PROPERTIES))
    return loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
