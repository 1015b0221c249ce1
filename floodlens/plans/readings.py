"""All live readings as one table."""

from __future__ import annotations

from functools import reduce
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.operators import clean
from floodlens.session import output_dir
from floodlens.sources.tables import read_table

FEEDS = {"weather": "weather_log", "rain": "rain_log", "river": "river_log"}

READING = {
    "reading_id": "long", "timestamp": "timestamp", "city": "string", "lat": "double", "lon": "double",
    "temperature_c": "double", "precipitation_mm": "double", "humidity_percent": "double", "wind_speed_kmh": "double",
    "surface_pressure": "double", "cloud_cover_percent": "double",
    "period_start": "timestamp", "period_end": "timestamp", "rainfall_mm": "double", "hourly_max_mm": "double",
    "hours_with_rain": "int", "source": "string",
    "river": "string", "station": "string", "level": "double", "danger": "double", "warning": "double",
}


def merge_readings(logs: dict[str, DataFrame]) -> DataFrame:
    """One table of the readings of all feeds, by the columns of READING; `feed` names the
    log. Of readings that differ in their id only, the lowest id stays, so merging the
    result's logs again changes nothing."""
    content = [c for c in READING if c != "reading_id"]
    feeds = [clean.conform(log, READING).groupBy(*content).agg(F.min("reading_id").alias("reading_id")).select(F.lit(feed).alias("feed"), *READING)
             for feed, log in logs.items()]
    return reduce(DataFrame.unionByName, feeds)


def live_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weather, rain and river logs as one table, without readings that were delivered
    again. It is written to `out_dir`, one folder per feed (by default a new folder in the
    checkpoint folder), and read back."""
    out_dir = output_dir(spark, "readings", out_dir)
    merged = merge_readings({feed: read_table(spark, data_dir, table) for feed, table in FEEDS.items()})
    merged.write.partitionBy("feed").parquet(out_dir)
    return spark.read.parquet(out_dir).select("feed", *READING)


def _feed_sql(feed: str, own: list[str]) -> str:
    def value(c: str) -> str:
        if c not in own:
            return f"null::{ {'long': 'bigint', 'string': 'varchar'}.get(READING[c], READING[c])} as {c}"
        return f"case when isfinite({c}) then {c} end as {c}" if READING[c] == "double" else c

    columns = ", ".join(value(c) for c in READING if c != "reading_id")
    return (f"select '{feed}' as feed, min(reading_id) as reading_id, * exclude (reading_id) "
            f"from (select reading_id, {columns} from {FEEDS[feed]}) group by all")


_SHARED = ["timestamp", "city", "lat", "lon"]
LIVE_READINGS_SQL = " union all ".join((
    _feed_sql("weather", [*_SHARED, "temperature_c", "precipitation_mm", "humidity_percent", "wind_speed_kmh", "surface_pressure", "cloud_cover_percent"]),
    _feed_sql("rain", [*_SHARED, "period_start", "period_end", "rainfall_mm", "hourly_max_mm", "hours_with_rain", "source"]),
    _feed_sql("river", [*_SHARED, "river", "station", "level", "danger", "warning"]),
))
