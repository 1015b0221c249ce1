"""Jobs over the place (city) dimension: box filters, name matching,
projections, nearest terrain and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.functions.geo import mercator_x, mercator_y
from floodlens.functions.rules import project_population
from floodlens.operators import geometry as geo
from floodlens.operators import nearest, profile, series
from floodlens.sources import payloads as pl
from floodlens.sources.tables import read_table

# Study box (degrees, inclusive): lat 20–25, lon 68–75.
STUDY_BOX = (20.0, 25.0, 68.0, 75.0)
# Wider box for provisional gauges: lat 6–37, lon 68–97.
GAUGE_BOX = (6.0, 37.0, 68.0, 97.0)


def located_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def in_box(lat: str, lon: str, box: tuple[float, float, float, float]) -> F.Column:
    return F.col(lat).between(box[0], box[1]) & F.col(lon).between(box[2], box[3])


def places_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places inside the study box, edges included (pushed down to the scan)."""
    return read_table(spark, data_dir, "places").where(in_box("lat", "lon", STUDY_BOX)).select(
        "place_id", "city", "state", "lat", "lon", "population")


PLACES_IN_BOX_SQL = """
select place_id, city, state, lat, lon, population from places where lat between 20 and 25 and lon between 68 and 75
"""


def name_key(col: str) -> F.Column:
    """Match key for place names: trimmed and lower-cased (no accent folding)."""
    return F.lower(F.trim(F.col(col)))


def population_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population of each city seen in the weather log, matched by name without
    regard to case or surrounding spaces; unmatched cities get 0."""
    cities = read_table(spark, data_dir, "weather_log").where(F.col("city").isNotNull()).select("city").distinct()
    places = read_table(spark, data_dir, "places").select(name_key("city").alias("__k"), "place_id", "population")
    out = cities.withColumn("__k", name_key("city")).join(places, "__k", "left")
    return out.select("city", "place_id", F.coalesce("population", F.lit(0)).cast("long").alias("population"))


POPULATION_BY_NAME_SQL = """
select w.city, p.place_id, coalesce(p.population, 0)::bigint as population
from (select distinct city from weather_log where city is not null) w
left join places p on lower(trim(w.city)) = lower(trim(p.city))
"""


def nearest_terrain_frame(places: DataFrame, terrain: DataFrame) -> DataFrame:
    near = nearest.nearest_point(places, terrain, "lat", "lon", "point_id", "lat", "lon",
                                 ["elevation", "slope", "river_distance", "landcover"])
    return places.join(near, ["lat", "lon"])


def nearest_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located place with its nearest terrain point's attributes."""
    out = nearest_terrain_frame(located_places(spark, data_dir), read_table(spark, data_dir, "terrain_points"))
    return out.select("place_id", "point_id", "d2", "elevation", "slope", "river_distance", "landcover")


NEAREST_TERRAIN_SQL = """
select place_id, point_id, d2, elevation, slope, river_distance, landcover from (
  select p.place_id, t.point_id, (t.lat - p.lat)^2 + (t.lon - p.lon)^2 d2, t.elevation, t.slope, t.river_distance, t.landcover,
    row_number() over (partition by p.place_id order by (t.lat - p.lat)^2 + (t.lon - p.lon)^2, t.point_id) k
  from places p, terrain_points t where p.lat is not null and p.lon is not null) where k = 1
"""


def reproject_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place coordinates in Web Mercator metres (EPSG:3857)."""
    return located_places(spark, data_dir).select("place_id", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))


REPROJECT_PLACES_SQL = """
select place_id, 6378137 * radians(lon) as x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) as y
from places where lat is not null and lon is not null
"""


def population_growth_top(spark: SparkSession, data_dir: str, k: int = 10, factor: float = 1.23) -> DataFrame:
    """Census population projected to 2026; the k places with the largest growth."""
    p = read_table(spark, data_dir, "places").where(F.col("population").isNotNull())
    g = p.select("place_id", "city", "population", project_population("population", factor).alias("projected_2026"))
    g = g.withColumn("growth", F.col("projected_2026") - F.col("population"))
    top = profile.rank_rows(g, [F.col("growth").desc(), F.col("place_id")], k)
    return top.select("rank", "place_id", "city", "population", "projected_2026", "growth")


POPULATION_GROWTH_TOP_SQL = """
with g as (select place_id, city, population, round_even(population * 1.23, 0)::bigint projected_2026 from places
  where population is not null)
select (row_number() over (order by projected_2026 - population desc, place_id))::int as rank, place_id, city, population,
  projected_2026, projected_2026 - population as growth from g order by growth desc, place_id limit 10
"""


def nearest_gauge(spark: SparkSession, data_dir: str, max_km: float = 30.0) -> DataFrame:
    """Nearest river gauge of each located place on the WGS84 ellipsoid; beyond
    `max_km` the station is 'Auto-Calculated', with no gauges 'Global Station'."""
    gauges = pl.station_features(read_table(spark, data_dir, "payloads")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn("gid", F.struct("payload_id", "pos"))
    places = located_places(spark, data_dir)
    near = nearest.nearest_point(places, gauges, "lat", "lon", "gid", "lat", "lon", ["station_id", "river"],
                                 metric="geodesic_km", distance_col="distance_km")
    out = places.join(near, ["lat", "lon"], "left")
    label = (F.when(F.col("gid").isNull(), "Global Station")
             .when(F.col("distance_km") <= max_km, F.col("station_id"))
             .otherwise("Auto-Calculated"))
    return out.select("place_id", "station_id", "river", "distance_km", label.alias("station_label"))


def gauges_from_rivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional gauges at the first vertex of each single-part river line
    inside the gauge box, danger 20 and warning 18, one per position."""
    r = read_table(spark, data_dir, "rivers").where(F.col("geometry.kind") == "LineString")
    v = F.col("geometry.parts")[0][0][0]
    pts = r.select("river_id", "name", v["y"].alias("lat"), v["x"].alias("lon")).where(
        in_box("lat", "lon", GAUGE_BOX))
    first = pts.groupBy("lat", "lon").agg(F.min(F.struct("river_id", "name")).alias("__r"))
    return first.select(F.col("__r.river_id").alias("river_id"), F.col("__r.name").alias("name"), "lat", "lon",
                        F.lit(20.0).alias("danger"), F.lit(18.0).alias("warning"))


GAUGES_FROM_RIVERS_SQL = """
with p as (select river_id, name, geometry.parts[1][1][1].y lat, geometry.parts[1][1][1].x lon from rivers
  where geometry.kind = 'LineString'),
q as (select * from p where lat between 6 and 37 and lon between 68 and 97)
select river_id, name, lat, lon, 20.0 as danger, 18.0 as warning from (
  select *, row_number() over (partition by lat, lon order by river_id) k from q) where k = 1
"""


# Farthest waterway (metres) that may name a place, by its type.
NAMING_REACH = {"river": 20_000.0, "stream": 5_000.0, "canal": 5_000.0}
MERCATOR_LIMIT = 85.06  # degrees; Web Mercator ends here


def river_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The river of every place: the nearest named waterway in reach, else the type
    of the nearest unnamed one, else a name made from the city.

    Places and line segments meet in grid cells, and only those within reach, so
    a place never meets distant lines."""
    places = read_table(spark, data_dir, "places")
    reach = F.create_map(*[F.lit(v) for item in NAMING_REACH.items() for v in item])
    lines = read_table(spark, data_dir, "rivers").where(F.col("waterway").isin(*NAMING_REACH))
    segs = geo.line_segments(lines.select("river_id", geo.project_geometry(F.col("geometry")).alias("geometry")), "river_id")
    cell = max(NAMING_REACH.values())
    near = geo.in_cells(segs, ["river_id", "x1", "y1", "x2", "y2"], cell)
    sites = located_places(spark, data_dir).where(F.abs("lat") <= MERCATOR_LIMIT).select("lat", "lon").distinct().select(
        "lat", "lon", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"), F.cos(F.radians("lat")).alias("scale"))
    around = F.lit(cell) / F.col("scale")
    probes = sites.select("*", F.explode(geo.cell_range(F.col("x") - around, F.col("x") + around, cell)).alias("__i")).select(
        "*", F.explode(geo.cell_range(F.col("y") - around, F.col("y") + around, cell)).alias("__j"))
    metres = geo.point_segment_distance(*[F.col(c) for c in ("x", "y", "x1", "y1", "x2", "y2")]) * F.col("scale")
    found = probes.join(near, ["__i", "__j"]).groupBy("lat", "lon", "river_id").agg(F.min(metres).alias("distance_m"))
    named = F.when(F.trim("name") != "", F.col("name"))
    found = found.join(lines.select("river_id", named.alias("name"), "waterway"), "river_id").where(
        F.col("distance_m") <= reach[F.col("waterway")])
    best = series.first_per_key(found, ["lat", "lon"], [F.col("name").isNull(), F.col("distance_m"), F.col("river_id")])
    return places.join(best, ["lat", "lon"], "left").select(
        "place_id",
        F.coalesce("name", F.concat(F.lit("Local "), F.initcap("waterway")), F.concat(F.trim("city"), F.lit(" Area River"))).alias("river"),
        F.when(F.col("name").isNotNull(), "named").when(F.col("river_id").isNotNull(), "local").otherwise("area").alias("method"),
        "river_id", "distance_m")


RIVER_NAMES_SQL = """
with v as (select river_id, name, waterway, unnest(geometry.parts) part from rivers where waterway in ('river', 'stream', 'canal')),
l as (select river_id, name, waterway, unnest(part) line from v),
e as (select river_id, name, waterway, unnest(list_zip(line[:-2], line[2:])) s from l),
m as (select river_id, case when trim(name) != '' then name end as name, waterway,
  6378137 * radians(s[1].x) x1, 6378137 * ln(tan(pi() / 4 + radians(s[1].y) / 2)) y1,
  6378137 * radians(s[2].x) x2, 6378137 * ln(tan(pi() / 4 + radians(s[2].y) / 2)) y2 from e),
p as (select place_id, city, lat, 6378137 * radians(lon) x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) y from places),
t as (select *, case when x1 = x2 and y1 = y2 then 0 else greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
  / ((x2 - x1) ^ 2 + (y2 - y1) ^ 2))) end as t from p, m where x is not null and y is not null),
d as (select place_id, river_id, name, waterway,
  min(sqrt((x - x1 - t * (x2 - x1)) ^ 2 + (y - y1 - t * (y2 - y1)) ^ 2)) * cos(radians(any_value(lat))) as distance_m
  from t group by all),
b as (select * from (select *, row_number() over (partition by place_id order by name is null, distance_m, river_id) k from d
  where distance_m <= case when waterway = 'river' then 20000 else 5000 end) where k = 1)
select p.place_id, coalesce(b.name, 'Local ' || upper(waterway[1]) || waterway[2:], trim(p.city) || ' Area River') as river,
  case when b.name is not null then 'named' when river_id is not null then 'local' else 'area' end as method, river_id, distance_m
from p left join b using (place_id)
"""
