"""Jobs over the live weather, satellite rain and river logs.

The logs arrive out of order (a higher reading_id can carry an older time) and
with re-delivered rows; every job states how it treats both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.functions.hashing import unit_draw
from floodlens.functions.rules import clean_number, is_true, nan_as_null, rain_class, river_status
from floodlens.operators import clean, profile, series
from floodlens.session import output_dir
from floodlens.sources.tables import read_table

WEATHER_MEASURES = [
    "temperature_c", "precipitation_mm", "humidity_percent",
    "wind_speed_kmh", "surface_pressure", "cloud_cover_percent",
]

# Rain model input contract: column, min, max.
RAIN_MODEL_CONTRACT = [
    ("temperature_c", 15.0, 48.0),
    ("humidity_percent", 20.0, 100.0),
    ("surface_pressure", 985.0, 1035.0),
    ("wind_speed_kmh", 0.0, 80.0),
    ("cloud_cover_percent", 0.0, 100.0),
]


def weather_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_log")


# ---------------------------------------------------------------- filters

def sensor_faults() -> tuple[F.Column, F.Column]:
    """Whether a reading's precipitation, and its humidity, are impossible; missing values are not."""
    rain, humidity = nan_as_null("precipitation_mm"), nan_as_null("humidity_percent")
    return is_true(rain > 800), is_true((humidity < 0) | (humidity > 100))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with impossible sensor values: precipitation above 800 mm or
    humidity outside 0–100 %, tagged with which test failed."""
    w = weather_log(spark, data_dir)
    p, h = sensor_faults()
    return w.where(p | h).select(
        "reading_id", "timestamp", "city", "precipitation_mm", "humidity_percent",
        F.when(p & ~h, "precipitation").when(h & ~p, "humidity").otherwise("both").alias("reason"),
    )


SENSOR_ANOMALIES_SQL = """
select reading_id, timestamp, city, precipitation_mm, humidity_percent,
  case when coalesce(precipitation_mm > 800, false) and not coalesce(humidity_percent < 0 or humidity_percent > 100, false) then 'precipitation'
       when coalesce(humidity_percent < 0 or humidity_percent > 100, false) and not coalesce(precipitation_mm > 800, false) then 'humidity'
       else 'both' end as reason
from weather_log
where precipitation_mm > 800 or humidity_percent < 0 or humidity_percent > 100
"""


def drainage_failures(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The first k readings (lowest reading_id) with rain above 150 mm and
    humidity above 95 %: drains overwhelmed in saturated air."""
    w = weather_log(spark, data_dir)
    hits = w.where((F.col("precipitation_mm") > 150) & (F.col("humidity_percent") > 95))
    return hits.orderBy("reading_id").limit(k).select(
        "reading_id", "timestamp", "city", "precipitation_mm", "humidity_percent")


DRAINAGE_FAILURES_SQL = """
select reading_id, timestamp, city, precipitation_mm, humidity_percent from weather_log
where precipitation_mm > 150 and humidity_percent > 95 order by reading_id limit 3
"""


def rain_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light / Moderate / Heavy / Very Heavy class of every reading's rain."""
    w = weather_log(spark, data_dir)
    return w.select("reading_id", "precipitation_mm", rain_class("precipitation_mm").alias("rain_class"))


RAIN_CLASSES_SQL = """
select reading_id, precipitation_mm,
  case when precipitation_mm is null then null when precipitation_mm > 50 then 'Very Heavy'
       when precipitation_mm > 20 then 'Heavy' when precipitation_mm > 5 then 'Moderate' else 'Light' end as rain_class
from weather_log
"""


def river_readings_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal / Warning / Above Danger status of every river reading (null level as 0)."""
    r = read_table(spark, data_dir, "river_log")
    return r.select("reading_id", F.coalesce("level", F.lit(0.0)).alias("level"), river_status("level").alias("status"))


RIVER_READINGS_STATUS_SQL = """
select reading_id, coalesce(level, 0.0) as level,
  case when coalesce(level, 0) > 50 then 'Above Danger' when coalesce(level, 0) > 15 then 'Warning' else 'Normal' end as status
from river_log
"""


def weather_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample: keep a reading when md5(reading_id:seed) falls below
    the fraction; a larger fraction gives a superset."""
    w = weather_log(spark, data_dir)
    return w.where(unit_draw("reading_id", seed=seed) < fraction).select(
        "reading_id", "timestamp", "city", "precipitation_mm")


WEATHER_SAMPLE_SQL = """
select reading_id, timestamp, city, precipitation_mm from weather_log
where (('0x' || substr(md5(reading_id::varchar || ':42'), 1, 8))::UBIGINT::DOUBLE / 4294967296.0) < 0.1
"""


# ---------------------------------------------------------------- latest rows

def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading per city by timestamp, ties to the highest reading_id,
    whatever the arrival order."""
    w = weather_log(spark, data_dir).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    cols = ["reading_id", "timestamp", "lat", "lon"] + WEATHER_MEASURES
    return series.latest_per_key(w, ["city"], ["timestamp", "reading_id"], cols)


LATEST_PER_CITY_SQL = """
select city, reading_id, timestamp, lat, lon, temperature_c, precipitation_mm, humidity_percent,
       wind_speed_kmh, surface_pressure, cloud_cover_percent
from (select *, row_number() over (partition by city order by timestamp desc, reading_id desc) rn
      from weather_log where city is not null and timestamp is not null) where rn = 1
"""


def prefer_rain_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's current satellite rain by source priority: the latest
    'archive' row, else the latest 'forecast' row, else zeros tagged FAILED.

    The first row per city by (priority, timestamp, reading_id), limited per key
    before the shuffle."""
    r = read_table(spark, data_dir, "rain_log").where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    prio = F.when(F.col("source") == "archive", 2).when(F.col("source") == "forecast", 1).otherwise(0)
    best = series.top_n_per_key(r.withColumn("prio", prio), ["city"],
                                [F.col("prio").desc(), F.col("timestamp").desc(), F.col("reading_id").desc()], 1)
    ok = F.col("prio") > 0
    return best.select(
        "city",
        F.when(ok, F.col("source")).otherwise(F.lit("FAILED")).alias("source"),
        F.when(ok, F.col("reading_id")).alias("reading_id"),
        F.when(ok, F.col("timestamp")).alias("timestamp"),
        F.when(ok, F.col("rainfall_mm")).otherwise(F.lit(0.0)).alias("rainfall_mm"),
        F.when(ok, F.col("hourly_max_mm")).otherwise(F.lit(0.0)).alias("hourly_max_mm"),
        F.when(ok, F.col("hours_with_rain")).otherwise(F.lit(0)).alias("hours_with_rain"),
    )


PREFER_RAIN_SOURCE_SQL = """
with r as (select * from rain_log where city is not null and timestamp is not null),
ranked as (select *, row_number() over (partition by city order by case source when 'archive' then 2 when 'forecast' then 1 else 0 end desc, timestamp desc, reading_id desc) rn,
  case source when 'archive' then 2 when 'forecast' then 1 else 0 end prio from r)
select city, case when prio > 0 then source else 'FAILED' end as source,
  case when prio > 0 then reading_id end as reading_id, case when prio > 0 then timestamp end as timestamp,
  case when prio > 0 then rainfall_mm else 0.0 end as rainfall_mm,
  case when prio > 0 then hourly_max_mm else 0.0 end as hourly_max_mm,
  case when prio > 0 then hours_with_rain else 0 end as hours_with_rain
from ranked where rn = 1
"""


def river_level_from_readings(rain_log: DataFrame, n: int = 7) -> DataFrame:
    """Estimated river level per city from its n latest rain readings:
    2 + 0.05·last + 0.02·sum of 3 latest + 0.01·sum of n latest, half-even to 2 decimals."""
    r = rain_log.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    top = series.top_n_per_key(r, ["city"], [F.col("timestamp").desc(), F.col("reading_id").desc()], n, "pos")
    v = F.coalesce(F.col("rainfall_mm"), F.lit(0.0))
    agg = top.groupBy("city").agg(
        F.count(F.lit(1)).cast("int").alias("readings"),
        F.sum(F.when(F.col("pos") == 1, v).otherwise(0.0)).alias("last"),
        F.sum(F.when(F.col("pos") <= 3, v).otherwise(0.0)).alias("sum3"),
        F.sum(v).alias("sum7"),
    )
    level = F.bround(F.lit(2.0) + 0.05 * F.col("last") + 0.02 * F.col("sum3") + 0.01 * F.col("sum7"), 2)
    return agg.select("city", "readings", level.alias("level_m"))


def river_level_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """River level per city from its seven most recent satellite rain readings."""
    return river_level_from_readings(read_table(spark, data_dir, "rain_log"))


RIVER_LEVEL_ESTIMATE_SQL = """
with t as (select city, coalesce(rainfall_mm, 0.0) v,
  row_number() over (partition by city order by timestamp desc, reading_id desc) pos
  from rain_log where city is not null and timestamp is not null)
select city, count(*)::int as readings,
  round_even(2 + 0.05 * sum(case when pos = 1 then v else 0 end) + 0.02 * sum(case when pos <= 3 then v else 0 end)
    + 0.01 * sum(v), 2) as level_m
from t where pos <= 7 group by city
"""


def latest_batch_top_wind(spark: SparkSession, data_dir: str, batch: int = 212, k: int = 10) -> DataFrame:
    """From the newest batch of readings, drop incomplete rows and rank the k windiest."""
    w = weather_log(spark, data_dir).where(F.col("timestamp").isNotNull())
    newest = w.orderBy(F.col("timestamp").desc(), F.col("reading_id").desc()).limit(batch).dropna(how="any")
    top = profile.rank_rows(newest, [F.col("wind_speed_kmh").desc(), F.col("reading_id").desc()], k)
    return top.select("rank", "reading_id", "timestamp", "city", "wind_speed_kmh", "temperature_c", "humidity_percent")


LATEST_BATCH_TOP_WIND_SQL = """
with b as (select * from weather_log where timestamp is not null order by timestamp desc, reading_id desc limit 212),
c as (select * from b where reading_id is not null and timestamp is not null and city is not null and lat is not null
  and lon is not null and temperature_c is not null and precipitation_mm is not null and humidity_percent is not null
  and wind_speed_kmh is not null and surface_pressure is not null and cloud_cover_percent is not null)
select (row_number() over (order by wind_speed_kmh desc, reading_id desc))::int as rank, reading_id, timestamp, city,
  wind_speed_kmh, temperature_c, humidity_percent
from c order by wind_speed_kmh desc, reading_id desc limit 10
"""


# ---------------------------------------------------------------- audits

def feed_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, rows with an invalid time, first and last time and cities per live feed.

    Which feeds have rows of each watched city is written to `out_dir`/cities (by default
    in a new folder in the checkpoint folder)."""
    feed_presence(spark, data_dir).write.parquet(f"{output_dir(spark, 'feed-status', out_dir)}/cities")
    feeds = [("weather", "weather_log"), ("rain", "rain_log"), ("river", "river_log")]
    tagged = None
    for tag, table in feeds:
        part = read_table(spark, data_dir, table).select(F.lit(tag).alias("feed"), "timestamp", "city")
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("invalid_time"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("city").alias("cities"),
    )


FEED_STATUS_SQL = """
select feed, count(*) as rows, count(*) filter (where timestamp is null) as invalid_time,
  min(timestamp) as first_ts, max(timestamp) as last_ts, count(distinct city) as cities
from (select 'weather' feed, timestamp, city from weather_log union all
      select 'rain', timestamp, city from rain_log union all select 'river', timestamp, city from river_log)
group by feed
"""


def feed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched city: which live feeds have any row for it, and whether any does."""
    feeds = [("weather", "weather_log"), ("rain", "rain_log"), ("river", "river_log")]
    tagged = None
    for tag, table in feeds:
        part = read_table(spark, data_dir, table).where(F.col("city").isNotNull()).select(
            "city", F.lit(tag).alias("feed"))
        tagged = part if tagged is None else tagged.unionByName(part)
    out = tagged.groupBy("city").agg(*[F.max(F.col("feed") == tag).alias(f"has_{tag}") for tag, _ in feeds])
    return out.withColumn("any_active", F.col("has_weather") | F.col("has_rain") | F.col("has_river"))


def weather_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls (NaN included) in each weather_log column, and the share of complete rows."""
    return profile.null_audit(weather_log(spark, data_dir))


WEATHER_NULL_AUDIT_SQL = """
with t as (select * from weather_log), n as (select count(*) rows,
  count(*) filter (where reading_id is null) c0, count(*) filter (where timestamp is null) c1,
  count(*) filter (where city is null) c2, count(*) filter (where lat is null or isnan(lat)) c3,
  count(*) filter (where lon is null or isnan(lon)) c4,
  count(*) filter (where temperature_c is null or isnan(temperature_c)) c5,
  count(*) filter (where precipitation_mm is null or isnan(precipitation_mm)) c6,
  count(*) filter (where humidity_percent is null or isnan(humidity_percent)) c7,
  count(*) filter (where wind_speed_kmh is null or isnan(wind_speed_kmh)) c8,
  count(*) filter (where surface_pressure is null or isnan(surface_pressure)) c9,
  count(*) filter (where cloud_cover_percent is null or isnan(cloud_cover_percent)) c10,
  count(*) filter (where reading_id is not null and timestamp is not null and city is not null
    and not coalesce(isnan(lat), true) and not coalesce(isnan(lon), true)
    and not coalesce(isnan(temperature_c), true) and not coalesce(isnan(precipitation_mm), true)
    and not coalesce(isnan(humidity_percent), true) and not coalesce(isnan(wind_speed_kmh), true)
    and not coalesce(isnan(surface_pressure), true) and not coalesce(isnan(cloud_cover_percent), true)) complete
  from t)
select * from (
  select 'reading_id' as column, c0 as nulls, 100.0 * c0 / rows as pct, rows from n union all
  select 'timestamp', c1, 100.0 * c1 / rows, rows from n union all
  select 'city', c2, 100.0 * c2 / rows, rows from n union all
  select 'lat', c3, 100.0 * c3 / rows, rows from n union all
  select 'lon', c4, 100.0 * c4 / rows, rows from n union all
  select 'temperature_c', c5, 100.0 * c5 / rows, rows from n union all
  select 'precipitation_mm', c6, 100.0 * c6 / rows, rows from n union all
  select 'humidity_percent', c7, 100.0 * c7 / rows, rows from n union all
  select 'wind_speed_kmh', c8, 100.0 * c8 / rows, rows from n union all
  select 'surface_pressure', c9, 100.0 * c9 / rows, rows from n union all
  select 'cloud_cover_percent', c10, 100.0 * c10 / rows, rows from n union all
  select '*', c0+c1+c2+c3+c4+c5+c6+c7+c8+c9+c10, 100.0 * complete / rows, rows from n)
"""


def weather_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, re-delivered rows (equal apart from reading_id), distinct cities and sites."""
    return profile.duplicate_audit(weather_log(spark, data_dir), ["reading_id"], ["city", "lat", "lon"])


WEATHER_DUPLICATE_AUDIT_SQL = """
select (select count(*) from weather_log) as rows,
  (select count(*) from weather_log) - (select count(*) from (select distinct * exclude (reading_id) from weather_log)) as repeated,
  (select count(distinct city) from weather_log) as distinct_cities,
  (select count(*) from (select distinct city, lat, lon from weather_log where city is not null and lat is not null and lon is not null)) as distinct_sites
"""


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each source tag occurs in the satellite rain log, with its share."""
    return profile.value_counts(read_table(spark, data_dir, "rain_log"), "source")


SOURCE_COUNTS_SQL = """
select source, count(*) as count, 100.0 * count(*) / sum(count(*)) over () as pct
from rain_log where source is not null group by source
"""


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every ordered pair of weather measures."""
    return profile.correlation_matrix(weather_log(spark, data_dir), WEATHER_MEASURES)


def describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each weather measure."""
    return profile.describe(weather_log(spark, data_dir), WEATHER_MEASURES)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5×IQR fences and the count outside them for each weather measure."""
    return profile.iqr_outliers(weather_log(spark, data_dir), WEATHER_MEASURES)


def _measure_union(select_one: str) -> str:
    return " union all ".join(select_one.format(c=c) for c in WEATHER_MEASURES)


WEATHER_CORRELATIONS_SQL = "select * from (" + " union all ".join(
    f"""select '{a}' as col_a, '{b}' as col_b,
      case when regr_sxx({a}, {b}) > 0 and regr_syy({a}, {b}) > 0 then
        greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) end as r,
      regr_count({a}, {b}) as n
    from (select case when isnan({a}) then null else {a} end as {a}{'' if a == b else f", case when isnan({b}) then null else {b} end as {b}"} from weather_log)"""
    for a in WEATHER_MEASURES for b in WEATHER_MEASURES) + ")"

DESCRIBE_WEATHER_SQL = _measure_union(
    """select '{c}' as column, 'double' as dtype, count(v) as count, avg(v) as mean, stddev_samp(v) as std,
    min(v) as min, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median, quantile_cont(v, 0.75) as q3,
    max(v) as max from (select case when isnan({c}) then null else {c} end v from weather_log)""")

IQR_OUTLIERS_SQL = _measure_union(
    """select '{c}' as column, q1, q3, q1 - 1.5 * (q3 - q1) as low, q3 + 1.5 * (q3 - q1) as high,
    (select count(*) from weather_log where {c} < q1 - 1.5 * (q3 - q1) or {c} > q3 + 1.5 * (q3 - q1)) as outliers,
    n as values from (select quantile_cont(v, 0.25) q1, quantile_cont(v, 0.75) q3, count(v) n
      from (select case when isnan({c}) then null else {c} end v from weather_log))""")


def prune_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric weather columns worth keeping: at least half filled and not constant."""
    cols = ["reading_id", "lat", "lon"] + WEATHER_MEASURES
    return profile.prune_columns(weather_log(spark, data_dir), cols)


PRUNE_WEATHER_COLUMNS_SQL = " union all ".join(
    f"""select '{c}' as column, count(v)::double / count(*) as filled, count(distinct v) as distinct_values,
      (count(v)::double / count(*) >= 0.5 and count(distinct v) > 1) as kept
    from (select case when isnan({c}::double) then null else {c}::double end v from weather_log)"""
    for c in ["reading_id", "lat", "lon"] + WEATHER_MEASURES)


# ---------------------------------------------------------------- model inputs

def impute_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weather measures with the exact column median (0 if none)."""
    return clean.impute_median(weather_log(spark, data_dir), WEATHER_MEASURES, ["reading_id"])


IMPUTE_WEATHER_MEDIANS_SQL = "with m as (select " + ", ".join(
    f"quantile_cont(case when isnan({c}) or isinf({c}) then null else {c} end, 0.5) as m_{c}" for c in WEATHER_MEASURES
) + " from weather_log) select reading_id, " + ", ".join(
    f"coalesce(case when isnan({c}) or isinf({c}) then null else {c} end, m_{c}, 0.0) as {c}" for c in WEATHER_MEASURES
) + " from weather_log, m"


def weather_inputs_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as rain-model input: defaults for missing values, then clipping."""
    return clean.prepare_inputs(weather_log(spark, data_dir), clean.RAIN_INPUTS, ["reading_id"])


WEATHER_INPUTS_PREPARED_SQL = "select reading_id, " + ", ".join(
    f"least(greatest(coalesce(case when isnan({s.column}) then null else {s.column} end, {s.default}), {s.lo}), {s.hi}) as {s.name}"
    for s in clean.RAIN_INPUTS) + " from weather_log"


def live_inputs_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather log checked against the rain model's input contract;
    `clean.require_valid` turns a failing report into an error."""
    return clean.validate_inputs(weather_log(spark, data_dir), RAIN_MODEL_CONTRACT)


LIVE_INPUTS_VALIDATION_SQL = " union all ".join(
    f"""select '{c}' as column, false as absent, count(*) filter (where {c} is null or isnan({c})) as null_count,
      count(*) filter (where {c} < {lo}) as below_min, count(*) filter (where {c} > {hi}) as above_max,
      (count(*) filter (where {c} is null or isnan({c})) = 0 and count(*) filter (where {c} < {lo}) = 0
        and count(*) filter (where {c} > {hi}) = 0) as valid from weather_log"""
    for c, lo, hi in RAIN_MODEL_CONTRACT)


# ---------------------------------------------------------------- feeds side by side

def observed_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain to act on per city now: the latest satellite reading, else the latest
    weather reading, else 0; and the higher of both.

    Both logs go through one ranking per city and feed, which keeps the latest
    reading; a city whose feed has no usable reading keeps one unusable row, so
    that it still appears."""
    def feed(table: str, name: str, value: str, usable: F.Column) -> DataFrame:
        log = read_table(spark, data_dir, table).where(F.col("city").isNotNull())
        return log.select(F.trim("city").alias("city"), F.lit(name).alias("feed"), "timestamp", "reading_id",
                          nan_as_null(value).alias("mm"), (usable & F.col("timestamp").isNotNull()).alias("usable"))

    failed = is_true(F.col("source").isin("FAILED", "ERROR"))
    readings = feed("rain_log", "satellite", "rainfall_mm", ~failed).unionByName(
        feed("weather_log", "weather", "precipitation_mm", F.lit(True)))
    latest = series.latest_per_key(readings, ["city", "feed"], ["usable", "timestamp", "reading_id"], ["usable", "mm"])
    both = latest.groupBy("city").agg(*[F.max(F.when(F.col("usable") & (F.col("feed") == f), F.col("mm"))).alias(f"{f}_mm")
                                        for f in ("satellite", "weather")])
    sat, ground = F.col("satellite_mm"), F.col("weather_mm")
    rain = clean.observed_rain(sat, ground, "priority")
    return both.select("city", "satellite_mm", "weather_mm", rain.alias("rain_mm"),
                       F.when(sat.isNotNull(), "satellite").when(ground.isNotNull(), "weather").otherwise("none").alias("source"),
                       clean.observed_rain(sat, ground, "max").alias("highest_mm"), rain_class(rain).alias("rain_class"))


OBSERVED_RAIN_SQL = """
with s as (select trim(city) city, arg_max(coalesce(nullif(rainfall_mm, 'nan'::double)::varchar, ''), (timestamp, reading_id)) t from rain_log
  where city is not null and timestamp is not null and coalesce(source, '') not in ('FAILED', 'ERROR') group by 1),
w as (select trim(city) city, arg_max(coalesce(nullif(precipitation_mm, 'nan'::double)::varchar, ''), (timestamp, reading_id)) t
  from weather_log where city is not null and timestamp is not null group by 1),
c as (select trim(city) city from rain_log where city is not null union select trim(city) from weather_log where city is not null),
j as (select c.city, nullif(s.t, '')::double as satellite_mm, nullif(w.t, '')::double as weather_mm
  from c left join s using (city) left join w using (city)),
r as (select *, coalesce(satellite_mm, weather_mm, 0.0) as rain_mm from j)
select city, satellite_mm, weather_mm, rain_mm,
  case when satellite_mm is not null then 'satellite' when weather_mm is not null then 'weather' else 'none' end as source,
  greatest(0.0, coalesce(satellite_mm, 0), coalesce(weather_mm, 0)) as highest_mm,
  case when rain_mm > 50 then 'Very Heavy' when rain_mm > 20 then 'Heavy' when rain_mm > 5 then 'Moderate' else 'Light' end as rain_class
from r
"""


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satellite rain rates against the ground readings of the same city and period.

    Periods and readings meet by city and clock hour. Each distinct period is
    measured once, however often its summary was delivered. A period has many hours,
    so the joins are merge joins: Spark expects few rows and would broadcast them all."""
    hour = 3600
    rain = read_table(spark, data_dir, "rain_log").where(
        F.col("source").isin("archive", "forecast") & F.col("city").isNotNull() & nan_as_null("rainfall_mm").isNotNull()
        & (F.col("period_start") < F.col("period_end"))).select("city", "period_start", "period_end", "rainfall_mm")
    over, damp = sensor_faults()
    ground = weather_log(spark, data_dir).where(nan_as_null("precipitation_mm").isNotNull() & ~over & ~damp).select(
        "city", "timestamp", "precipitation_mm", F.floor(F.unix_seconds("timestamp") / hour).alias("hour"))
    period = ["city", "period_start", "period_end"]
    hours = rain.select(*period).distinct().select(*period, F.explode(F.sequence(
        F.floor(F.unix_seconds("period_start") / hour), F.floor(F.unix_seconds("period_end") / hour))).alias("hour"))
    hourly = hours.hint("merge").join(ground, ["city", "hour"]).where(
        (F.col("timestamp") >= F.col("period_start")) & (F.col("timestamp") < F.col("period_end"))).groupBy(*period, "hour").agg(
        F.avg("precipitation_mm").alias("mm"))
    rates = hourly.groupBy(*period).agg(F.avg("mm").alias("ground"))
    length = (F.unix_micros("period_end") - F.unix_micros("period_start")) / (hour * 1e6)
    sat, gnd = F.col("satellite"), F.col("ground")
    pairs = rain.join(rates.hint("merge"), period).select("city", (F.col("rainfall_mm") / length).alias("satellite"), "ground")
    varies = (F.min(sat) < F.max(sat)) & (F.min(gnd) < F.max(gnd))
    return pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(sat).alias("satellite_mm_h"), F.avg(gnd).alias("ground_mm_h"),
        F.avg(sat - gnd).alias("bias"), F.avg(F.abs(sat - gnd)).alias("mae"), F.when(varies, F.corr(sat, gnd)).alias("correlation"))


FEED_AGREEMENT_SQL = """
with r as (select row_number() over () id, * from rain_log where source in ('archive', 'forecast') and city is not null
    and rainfall_mm is not null and not isnan(rainfall_mm) and period_start < period_end),
w as (select * from weather_log where precipitation_mm <= 800 and not coalesce(humidity_percent < 0 or humidity_percent > 100, false)),
h as (select id, r.city, rainfall_mm / (epoch_us(period_end) - epoch_us(period_start)) * 3.6e9 as sat, avg(precipitation_mm) mm
  from r join w on r.city = w.city and w.timestamp >= period_start and w.timestamp < period_end
  group by id, r.city, sat, date_trunc('hour', w.timestamp)),
p as (select id, city, sat, avg(mm) gnd from h group by id, city, sat)
select city, count(*) as pairs, avg(sat) as satellite_mm_h, avg(gnd) as ground_mm_h, avg(sat - gnd) as bias, avg(abs(sat - gnd)) as mae,
  case when min(sat) < max(sat) and min(gnd) < max(gnd) then corr(sat, gnd) end as correlation
from p group by city
"""
