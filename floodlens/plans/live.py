"""The live snapshot: one current row per watched city from the three feeds,
with nearest terrain and default fills, and the rules evaluated on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.functions.rules import (
    capacity_state, clean_number, drainage_capacity, drainage_stress, stress_level,
)
from floodlens.operators import clean, nearest, series
from floodlens.session import checkpoint_dir
from floodlens.sources.sinks import append_table
from floodlens.sources.tables import read_table

WEATHER_COLS = [
    "timestamp", "reading_id", "lat", "lon", "temperature_c", "precipitation_mm", "humidity_percent",
    "wind_speed_kmh", "surface_pressure", "cloud_cover_percent",
]

SNAPSHOT_COLUMNS = [
    "city", "timestamp", "lat", "lon", "temperature_c", "precipitation_mm", "humidity_percent", "wind_speed_kmh",
    "surface_pressure", "cloud_cover_percent", "rain_mm", "hourly_max_mm", "rain_source", "river", "station",
    "level", "danger", "warning", "elevation_m", "distance_to_river_m",
]


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())


def terrain_defaults(elevation: str = "elevation", river_distance: str = "river_distance") -> list:
    """Terrain columns with the snapshot defaults: elevation 50 m when missing
    (null, NaN or the −9999 fill), river distance 50 km when null."""
    e = clean_number(F.col(elevation))
    return [
        F.when(e.isNull() | (e == -9999), F.lit(50.0)).otherwise(e).alias("elevation_m"),
        F.coalesce(F.col(river_distance), F.lit(50000.0)).alias("distance_to_river_m"),
    ]


def build_snapshot(weather: DataFrame, rain: DataFrame, river: DataFrame, terrain: DataFrame) -> DataFrame:
    """Latest row per city and feed, left-joined on city to the weather rows,
    with the nearest terrain point to each weather position."""
    w = series.latest_per_key(_valid(weather), ["city"], ["timestamp", "reading_id"], WEATHER_COLS)
    r = series.latest_per_key(_valid(rain), ["city"], ["timestamp", "reading_id"],
                              ["timestamp", "reading_id", "rainfall_mm", "hourly_max_mm", "source"]).select(
        "city", F.col("rainfall_mm").alias("__rain"), "hourly_max_mm", F.col("source").alias("rain_source"))
    v = series.latest_per_key(_valid(river), ["city"], ["timestamp", "reading_id"],
                              ["timestamp", "reading_id", "river", "station", "level", "danger", "warning"]).drop(
        "timestamp", "reading_id")
    near = nearest.nearest_point(w, terrain, "lat", "lon", "point_id", "lat", "lon", ["elevation", "river_distance"])
    joined = (w.join(r, "city", "left").join(v, "city", "left")
              .join(near, ["lat", "lon"], "left"))
    return joined.select(
        "city", "timestamp", "lat", "lon", "temperature_c", "precipitation_mm", "humidity_percent", "wind_speed_kmh",
        "surface_pressure", "cloud_cover_percent",
        F.coalesce(F.col("__rain"), F.lit(0.0)).alias("rain_mm"), "hourly_max_mm", "rain_source",
        "river", "station", "level", "danger", "warning", *terrain_defaults())


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot of the logs in `data_dir`, kept nowhere."""
    return build_snapshot(read_table(spark, data_dir, "weather_log"), read_table(spark, data_dir, "rain_log"),
                          read_table(spark, data_dir, "river_log"), read_table(spark, data_dir, "terrain_points"))


def live_snapshot(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Current state of every watched city: latest weather, satellite rain and
    river readings, nearest terrain and the default fills. The rows are also
    appended, with the time they were taken as `snapshot_time`, to the table at
    `history_path` (by default snapshot_history in the checkpoint folder)."""
    path = history_path or f"{checkpoint_dir(spark).rstrip('/')}/snapshot_history"
    snapshot = current_snapshot(spark, data_dir).checkpoint()
    append_table(snapshot.withColumn("snapshot_time", F.lit(dt.datetime.now(dt.timezone.utc))), path)
    return snapshot


LIVE_SNAPSHOT_SQL = """
with w as (select * from (select *, row_number() over (partition by city order by timestamp desc, reading_id desc) rn
             from weather_log where city is not null and timestamp is not null) where rn = 1),
r as (select * from (select *, row_number() over (partition by city order by timestamp desc, reading_id desc) rn
             from rain_log where city is not null and timestamp is not null) where rn = 1),
v as (select * from (select *, row_number() over (partition by city order by timestamp desc, reading_id desc) rn
             from river_log where city is not null and timestamp is not null) where rn = 1),
t as (select * from (select w.city, p.elevation, p.river_distance,
        row_number() over (partition by w.city order by (p.lat - w.lat)^2 + (p.lon - w.lon)^2, p.point_id) k
      from w, terrain_points p) where k = 1)
select w.city, w.timestamp, w.lat, w.lon, w.temperature_c, w.precipitation_mm, w.humidity_percent, w.wind_speed_kmh,
  w.surface_pressure, w.cloud_cover_percent, coalesce(r.rainfall_mm, 0.0) as rain_mm, r.hourly_max_mm,
  r.source as rain_source, v.river, v.station, v.level, v.danger, v.warning,
  case when t.elevation is null or isnan(t.elevation) or t.elevation = -9999 then 50.0 else t.elevation end as elevation_m,
  coalesce(t.river_distance, 50000.0) as distance_to_river_m
from w left join r on w.city = r.city left join v on w.city = v.city left join t on w.city = t.city
"""


def prepare_flood_inputs(snapshot: DataFrame) -> DataFrame:
    """Fill and clip the five flood-model inputs; `clipped` counts clip changes."""
    return clean.prepare_inputs(snapshot, clean.FLOOD_INPUTS, ["city"], count_clipped="clipped")


def flood_inputs_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live snapshot made safe for the flood model: defaults, then clipping."""
    return prepare_flood_inputs(current_snapshot(spark, data_dir))


def _prepared_sql(src: str) -> str:
    parts, clips = [], []
    for s in clean.FLOOD_INPUTS:
        filled = f"coalesce(case when isnan({s.column}) then null else {s.column} end, {s.default})"
        parts.append(f"least(greatest({filled}, {s.lo}), {s.hi}) as {s.name}")
        clips.append(f"(case when {filled} < {s.lo} or {filled} > {s.hi} then 1 else 0 end)")
    return f"select city, {', '.join(parts)}, ({' + '.join(clips)})::int as clipped from ({src})"


FLOOD_INPUTS_PREPARED_SQL = _prepared_sql(LIVE_SNAPSHOT_SQL)


def flood_feature_columns(rain: F.Column, elevation: F.Column, distance: F.Column, lat: F.Column, lon: F.Column,
                          rain3: F.Column | None = None, rain7: F.Column | None = None) -> list:
    """The flood model's ten engineered inputs f1–f10. Without rain history the
    3- and 7-day sums are taken as 2.5 and 5 times today's rain."""
    r3 = rain3 if rain3 is not None else rain * 2.5
    r7 = rain7 if rain7 is not None else rain * 5.0
    return [
        r3.alias("f1"), r7.alias("f2"),
        (F.lit(10.0) * rain / (r7 + 0.1)).alias("f3"),
        (r3 / (r7 + 0.1)).alias("f4"),
        ((0.6 * r7 + 0.4 * r3) / (distance + 1.0)).alias("f5"),
        ((elevation / 100.0) * (F.lit(1.0) - F.lit(1.0) / (distance + 1.0))).alias("f6"),
        elevation.alias("f7"), distance.alias("f8"), lat.alias("f9"), lon.alias("f10"),
    ]


FEATURES = [f"f{i}" for i in range(1, 11)]


def features_from_prepared(prepared: DataFrame) -> DataFrame:
    return prepared.select("city", *flood_feature_columns(
        F.col("rain_mm"), F.col("elevation_m"), F.col("distance_to_river_m"), F.col("lat"), F.col("lon")))


def flood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten engineered flood inputs per watched city from current rain and terrain."""
    return features_from_prepared(flood_inputs_prepared(spark, data_dir))


FLOOD_FEATURES_SQL = f"""
select city, 2.5 * rain_mm as f1, 5.0 * rain_mm as f2, 10.0 * rain_mm / (5.0 * rain_mm + 0.1) as f3,
  2.5 * rain_mm / (5.0 * rain_mm + 0.1) as f4,
  (0.6 * 5.0 * rain_mm + 0.4 * 2.5 * rain_mm) / (distance_to_river_m + 1) as f5,
  (elevation_m / 100.0) * (1 - 1 / (distance_to_river_m + 1)) as f6,
  elevation_m as f7, distance_to_river_m as f8, lat as f9, lon as f10
from ({FLOOD_INPUTS_PREPARED_SQL})
"""


def drainage_stress_table(snapshot: DataFrame) -> DataFrame:
    cap = drainage_capacity(F.col("rain_mm"))
    return snapshot.select("city", "rain_mm", cap.alias("capacity")).select(
        "city", "rain_mm", "capacity", drainage_stress("rain_mm", "capacity").alias("stress")).select(
        "city", "rain_mm", "capacity", "stress", stress_level("stress").alias("stress_level"),
        capacity_state("capacity").alias("capacity_state"))


def drainage_stress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain capacity and stress of each watched city from its current rain."""
    return drainage_stress_table(current_snapshot(spark, data_dir))


DRAINAGE_STRESS_REPORT_SQL = f"""
with s as ({LIVE_SNAPSHOT_SQL}), c as (select city, rain_mm, greatest(10, 85 - trunc(rain_mm / 5)::bigint)::int as capacity from s)
select city, rain_mm, capacity, 100.0 * rain_mm / (capacity + 1) as stress,
  case when 100.0 * rain_mm / (capacity + 1) > 80 then 'CRITICAL' when 100.0 * rain_mm / (capacity + 1) > 50 then 'HIGH' else 'OPTIMAL' end as stress_level,
  case when capacity < 40 then 'critical' when capacity < 50 then 'urgent' else 'normal' end as capacity_state
from c
"""


def vulnerable_sites(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k wettest low-lying watched cities now: rain above 100 mm, elevation below 30 m."""
    s = current_snapshot(spark, data_dir).where((F.col("rain_mm") > 100) & (F.col("elevation_m") < 30))
    return s.orderBy(F.col("rain_mm").desc(), F.col("city")).limit(k).select("city", "rain_mm", "elevation_m")


VULNERABLE_SITES_SQL = f"""
select city, rain_mm, elevation_m from ({LIVE_SNAPSHOT_SQL}) where rain_mm > 100 and elevation_m < 30
order by rain_mm desc, city limit 5
"""


def overflow_threats(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k watched cities nearest a river with heavy rain: within 2 km, above 80 mm."""
    s = current_snapshot(spark, data_dir).where((F.col("distance_to_river_m") < 2000) & (F.col("rain_mm") > 80))
    return s.orderBy(F.col("distance_to_river_m"), F.col("city")).limit(k).select(
        "city", "distance_to_river_m", "rain_mm")


OVERFLOW_THREATS_SQL = f"""
select city, distance_to_river_m, rain_mm from ({LIVE_SNAPSHOT_SQL})
where distance_to_river_m < 2000 and rain_mm > 80 order by distance_to_river_m, city limit 3
"""
