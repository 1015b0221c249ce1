"""Landed API responses `(payload_id, feed, place_id, fetched_at, status, body)`
parsed with declared schemas.

Bodies are validated once with `try_parse_json` (malformed or truncated JSON
gives null) and then read with `from_json` against a declared schema per feed,
so parsing stays inside the JVM and malformed rows never fail a job; they are
listed by `quarantine` for refetching instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAILY_MAP_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("parameter", T.StructType([
            T.StructField("PRECTOTCORR", T.MapType(T.StringType(), T.DoubleType())),
        ])),
    ])),
])

CURRENT_FIELDS = ["time", "temperature_2m", "precipitation", "relative_humidity_2m", "wind_speed_10m",
                  "surface_pressure", "cloud_cover"]
CURRENT_STRUCT = T.StructType([T.StructField("time", T.StringType())] + [
    T.StructField(f, T.DoubleType()) for f in CURRENT_FIELDS[1:]])

CURRENT_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("current", CURRENT_STRUCT),
])

DAILY_ARRAYS_SCHEMA = T.StructType([
    T.StructField("elevation", T.DoubleType()),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("wind_speed_10m_max", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("current", CURRENT_STRUCT),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    ])),
])

DISCHARGE_SCHEMA = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("river_discharge", T.ArrayType(T.DoubleType())),
    ])),
])

PLACES_SCHEMA = T.StructType([
    T.StructField("elements", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("place", T.StringType()),
        ])),
    ]))),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("station_id", T.StringType()),
            T.StructField("code", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("river", T.StringType()),
            T.StructField("danger", T.DoubleType()),
            T.StructField("warning", T.DoubleType()),
        ])),
        T.StructField("geometry", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        ])),
    ]))),
])

# Object each feed needs before it can be parsed (JSON path); None: no requirement.
REQUIRED_PATH = {
    "daily_map": "$.properties.parameter.PRECTOTCORR",
    "current": "$.current",
    "daily_arrays": "$.daily.time",
    "hourly": "$.hourly",
    "places": "$.elements",
    "stations": "$.features",
    "discharge": None,
}

_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def usable(payloads: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed with status 200 and a well-formed JSON body."""
    return payloads.where((F.col("feed") == feed) & (F.col("status") == 200) & F.try_parse_json("body").isNotNull())


def parsed(payloads: DataFrame, feed: str, schema: T.StructType) -> DataFrame:
    """Usable rows of `feed` with the body parsed into column `j`."""
    return usable(payloads, feed).withColumn("j", F.from_json("body", schema, _JSON_OPTIONS))


def _present(body_variant: Column, path: str) -> Column:
    v = F.variant_get(body_variant, path, "variant")
    return v.isNotNull() & ~F.is_variant_null(v)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Every payload that cannot be used, with the first reason: 'status' (not
    200), 'malformed' (not JSON) or 'missing_field' (the feed's required object
    is absent; an empty object or array counts as present)."""
    v = F.try_parse_json("body")
    missing = F.lit(False)
    for feed, path in REQUIRED_PATH.items():
        if path is not None:
            missing = missing | ((F.col("feed") == feed) & ~_present(v, path))
    reason = (F.when(F.col("status") != 200, "status")
              .when(v.isNull(), "malformed")
              .when(missing, "missing_field"))
    return payloads.select("payload_id", "feed", "place_id", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def daily_map_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry of properties.parameter.PRECTOTCORR (yyyyMMdd → mm)."""
    p = parsed(payloads, "daily_map", DAILY_MAP_SCHEMA)
    return p.select("payload_id", "place_id", "fetched_at",
                    F.explode(F.col("j.properties.parameter.PRECTOTCORR")).alias("day_key", "rain_mm")).select(
        "payload_id", "place_id", "fetched_at", "day_key", F.try_to_date("day_key", "yyyyMMdd").alias("date"),
        F.col("rain_mm").cast("double").alias("rain_mm"))


def minute_timestamp(text: Column) -> Column:
    """ISO local time `yyyy-MM-ddTHH:mm`, read in the session zone (UTC)."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm"))


def current_rows(payloads: DataFrame) -> DataFrame:
    """One reading per current-weather payload; absent fields stay null."""
    p = parsed(payloads, "current", CURRENT_SCHEMA).where(F.col("j.current").isNotNull())
    c = "j.current."
    return p.select(
        "payload_id", "place_id", "fetched_at", minute_timestamp(F.col(c + "time")).alias("observed_at"),
        F.col("j.latitude").alias("lat"), F.col("j.longitude").alias("lon"),
        F.col(c + "temperature_2m").alias("temperature_c"), F.col(c + "precipitation").alias("precipitation_mm"),
        F.col(c + "relative_humidity_2m").alias("humidity_percent"), F.col(c + "wind_speed_10m").alias("wind_speed_kmh"),
        F.col(c + "surface_pressure").alias("surface_pressure"), F.col(c + "cloud_cover").alias("cloud_cover_percent"))


def daily_array_rows(payloads: DataFrame) -> DataFrame:
    """Historical rows zipped from the parallel daily arrays, plus one realtime
    row per payload from the current block (idx −1)."""
    p = parsed(payloads, "daily_arrays", DAILY_ARRAYS_SCHEMA)
    d = "j.daily."

    def at(arr: str) -> Column:
        return F.try_element_at(F.col(d + arr), F.col("__i") + 1)

    hist = p.select("payload_id", "place_id", F.col("j.elevation").alias("elevation"), "j",
                    F.posexplode(F.col(d + "time")).alias("__i", "__t")).select(
        "payload_id", "place_id", F.col("__i").cast("int").alias("idx"), F.lit("historical").alias("data_type"),
        F.try_to_date("__t", "yyyy-MM-dd").alias("day"), "elevation",
        at("precipitation_sum").alias("precipitation_mm"), at("temperature_2m_max").alias("temp_max_c"),
        at("temperature_2m_min").alias("temp_min_c"), at("wind_speed_10m_max").alias("wind_speed_max_kmh"))
    real = p.select(
        "payload_id", "place_id", F.lit(-1).alias("idx"), F.lit("realtime").alias("data_type"),
        F.to_date(minute_timestamp(F.col("j.current.time"))).alias("day"), F.col("j.elevation").alias("elevation"),
        F.col("j.current.precipitation").alias("precipitation_mm"), F.col("j.current.temperature_2m").alias("temp_max_c"),
        F.lit(None).cast("double").alias("temp_min_c"), F.col("j.current.wind_speed_10m").alias("wind_speed_max_kmh"))
    return hist.unionByName(real)


def hourly_summary(payloads: DataFrame) -> DataFrame:
    """Total, peak and wet hours of each hourly precipitation array (null hours
    count as 0; an empty or absent array gives zeros)."""
    p = parsed(payloads, "hourly", HOURLY_SCHEMA).where(F.col("j.hourly").isNotNull())
    vals = F.transform(F.coalesce(F.col("j.hourly.precipitation"), F.array().cast("array<double>")),
                       lambda x: F.coalesce(x, F.lit(0.0)))
    return p.select("payload_id", "place_id", "fetched_at", vals.alias("__v")).select(
        "payload_id", "place_id", "fetched_at",
        F.bround(F.aggregate("__v", F.lit(0.0), lambda a, x: a + x), 2).alias("total_mm"),
        F.bround(F.coalesce(F.array_max("__v"), F.lit(0.0)), 2).alias("max_mm"),
        F.size(F.filter("__v", lambda x: x > 0)).cast("int").alias("wet_hours"),
        F.size("__v").cast("int").alias("n_hours"))


def discharge_rows(payloads: DataFrame) -> DataFrame:
    """First value of daily.river_discharge per flood-feed payload, 0 if missing."""
    p = parsed(payloads, "discharge", DISCHARGE_SCHEMA)
    return p.select("payload_id", "place_id", "fetched_at",
                    F.coalesce(F.try_element_at(F.col("j.daily.river_discharge"), F.lit(1)), F.lit(0.0)).alias("discharge"))


def place_elements(payloads: DataFrame) -> DataFrame:
    """Named map-search elements with coordinates."""
    p = parsed(payloads, "places", PLACES_SCHEMA)
    e = p.select("payload_id", F.posexplode(F.col("j.elements")).alias("pos", "e"))
    return e.where((F.length("e.tags.name") > 0) & F.col("e.lat").isNotNull() & F.col("e.lon").isNotNull()).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), F.col("e.id").alias("element_id"),
        F.col("e.tags.name").alias("name"), F.col("e.tags.place").alias("place_type"),
        F.col("e.lat").alias("lat"), F.col("e.lon").alias("lon"))


def station_features(payloads: DataFrame) -> DataFrame:
    """Gauge rows from GeoJSON station collections; the id is the first
    non-empty of station_id, code and id; coordinates are [lon, lat]."""
    p = parsed(payloads, "stations", STATIONS_SCHEMA)
    f = p.select("payload_id", F.posexplode(F.col("j.features")).alias("pos", "f"))
    pr = "f.properties."
    sid = F.coalesce(*[F.nullif(F.col(pr + k), F.lit("")) for k in ("station_id", "code", "id")])
    coords = F.col("f.geometry.coordinates")
    return f.select("payload_id", F.col("pos").cast("int").alias("pos"), sid.alias("station_id"),
                    F.col(pr + "name").alias("name"), F.col(pr + "river").alias("river"),
                    F.col(pr + "danger").alias("danger"), F.col(pr + "warning").alias("warning"),
                    F.try_element_at(coords, F.lit(2)).alias("lat"), F.try_element_at(coords, F.lit(1)).alias("lon"))
