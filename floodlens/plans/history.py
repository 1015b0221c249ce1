"""Jobs over the daily station rain history (`rain_daily`).

Deliveries repeat and get revised: the merged history keeps one row per
station and day, the first delivery winning. Windows run per station, whose
history is bounded by the calendar, so no window partition grows with the
table; the hot city spreads over many stations.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlens.functions.hashing import unit_draw
from floodlens.functions.rules import FLOOD_PRESETS, clean_number, flood_label, yyyymmdd_to_date
from floodlens.operators import metrics, nearest, profile, series
from floodlens.session import checkpoint_dir, output_dir
from floodlens.sources.sinks import write_partitioned
from floodlens.sources.tables import read_table

RAIN_DAILY_COLUMNS = ["station_id", "date", "city", "lat", "lon", "rain_mm", "source", "fetched_at"]


# ---------------------------------------------------------------- merge

STATION_ROWS = 500_000  # in a partition, about


def by_station(rain_daily: DataFrame) -> DataFrame:
    """The same rows, each station's together, in as many partitions as their number
    asks for: a task's memory does not grow with the table, and all windows over a
    station or its days share this shuffle."""
    partitions = max(rain_daily.sparkSession.sparkContext.defaultParallelism, 1 + rain_daily.count() // STATION_ROWS)
    return rain_daily.repartition(partitions, "station_id")


def merge_history(rain_daily: DataFrame) -> DataFrame:
    """One row per station and day; the earliest delivery wins, negative (fill)
    rain becomes null, `revisions` counts the later distinct deliveries.

    Both steps are windows over (station, day), groups of a few deliveries, after
    one shuffle by station; rows equal in station, day and fetch time are copies,
    so the choice among them does not matter."""
    day = Window.partitionBy("station_id", "date")
    ranked = by_station(rain_daily).withColumn("__rn", F.row_number().over(day.orderBy("fetched_at"))).withColumn(
        "__n", F.size(F.collect_set("fetched_at").over(day)))
    return ranked.where(F.col("__rn") == 1).select(
        "station_id", "date", "city", "lat", "lon",
        F.when(F.col("rain_mm") < 0, F.lit(None).cast("double")).otherwise(F.col("rain_mm")).alias("rain_mm"),
        "source", "fetched_at", (F.col("__n") - 1).cast("int").alias("revisions"))


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_history(read_table(spark, data_dir, "rain_daily"))


def rain_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered daily station rain merged to one row per station and day."""
    return merged_history(spark, data_dir)


MERGED_HISTORY_SQL = """
select station_id, date, city, lat, lon, case when rain_mm < 0 then null else rain_mm end as rain_mm, source, fetched_at,
  revisions from (select *, row_number() over (partition by station_id, date order by fetched_at) rn,
  (count(distinct fetched_at) over (partition by station_id, date) - 1)::int as revisions from rain_daily) where rn = 1
"""
RAIN_HISTORY_MERGE_SQL = MERGED_HISTORY_SQL


def write_merged_history(merged: DataFrame, path: str) -> None:
    """Write the merged history partitioned by year; rewriting the same years
    with the same input leaves the same table."""
    write_partitioned(merged.withColumn("year", (F.col("date") / 10000).cast("int")), path, ["year"])


# ---------------------------------------------------------------- audits

def rain_daily_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit row: rows, repeated rows, distinct stations and cities, nulls
    per column, veracity and −999 fill rows. Grouping on the whole row once
    gives every figure in a second tiny aggregate.

    Describe statistics and correlations of the numeric columns and a rain histogram are
    written to `out_dir` (by default a new folder in the checkpoint folder)."""
    out_dir = output_dir(spark, "rain-audit", out_dir)
    for name, part in (("describe", rain_daily_describe), ("correlations", rain_daily_correlations), ("histogram", rain_daily_histogram)):
        part(spark, data_dir).write.parquet(f"{out_dir}/{name}")
    raw = read_table(spark, data_dir, "rain_daily")
    cols = [c.lower() for c in raw.columns]
    raw = raw.toDF(*cols)
    g = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    agg = g.agg(
        F.sum(n).alias("total_rows"), F.sum(n - 1).alias("duplicate_rows"),
        F.count_distinct("station_id").alias("distinct_stations"), F.count_distinct("city").alias("distinct_cities"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), n)), F.lit(0)).alias(f"__null_{c}") for c in cols],
        F.coalesce(F.sum(F.when(~any_null, n)), F.lit(0)).alias("__complete"),
        F.coalesce(F.sum(F.when(F.col("rain_mm") == -999, n)), F.lit(0)).alias("fill_value_rows"),
    )
    null_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(f"__null_{c}").cast("long"))])
    null_cells = sum((F.col(f"__null_{c}") for c in cols[1:]), F.col(f"__null_{cols[0]}"))
    return agg.select(
        "total_rows", "duplicate_rows", "distinct_stations", "distinct_cities", null_map.alias("null_counts"),
        null_cells.cast("long").alias("null_cells"),
        (F.lit(100.0) * F.col("__complete") / F.col("total_rows")).alias("veracity_pct"),
        F.col("fill_value_rows").cast("long").alias("fill_value_rows"))


RAIN_DAILY_AUDIT_SQL = """
select count(*) as total_rows, count(*) - (select count(*) from (select distinct * from rain_daily)) as duplicate_rows,
  count(distinct station_id) as distinct_stations, count(distinct city) as distinct_cities,
  map(['station_id','date','city','lat','lon','rain_mm','source','fetched_at'],
      [count(*) - count(station_id), count(*) - count(date), count(*) - count(city), count(*) - count(lat),
       count(*) - count(lon), count(*) - count(rain_mm), count(*) - count(source), count(*) - count(fetched_at)]) as null_counts,
  (count(*) * 8 - count(station_id) - count(date) - count(city) - count(lat) - count(lon) - count(rain_mm)
    - count(source) - count(fetched_at)) as null_cells,
  100.0 * count(*) filter (where station_id is not null and date is not null and city is not null and lat is not null
    and lon is not null and rain_mm is not null and source is not null and fetched_at is not null) / count(*) as veracity_pct,
  count(*) filter (where rain_mm = -999) as fill_value_rows
from rain_daily
"""


def rain_daily_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column describe statistics of the raw daily history's numeric columns."""
    return profile.describe(read_table(spark, data_dir, "rain_daily"), ["date", "lat", "lon", "rain_mm"])


def rain_daily_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the raw daily history's numeric columns."""
    return profile.correlation_matrix(read_table(spark, data_dir, "rain_daily"), ["date", "lat", "lon", "rain_mm"])


def rain_daily_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of raw daily rain (valid, non-negative values)."""
    raw = read_table(spark, data_dir, "rain_daily").where(F.col("rain_mm") >= 0)
    return profile.histogram(raw, "rain_mm", 20)


# Validation box for stations (degrees, inclusive).
STATION_BOX = (6.0, 37.5, 68.0, 97.5)
MAX_PLAUSIBLE_RAIN_MM = 1000.0


def quarantine_reason(lat_lo: float = STATION_BOX[0], lat_hi: float = STATION_BOX[1],
                      lon_lo: float = STATION_BOX[2], lon_hi: float = STATION_BOX[3]) -> F.Column:
    """First failing test of a delivered station-day, null when it passes."""
    lat, lon, rain = F.col("lat"), F.col("lon"), F.col("rain_mm")
    return (F.when(yyyymmdd_to_date("date").isNull(), "bad_date")
            .when(rain < 0, "fill_value")
            .when(rain.isNull(), "null_rain")
            .when(rain > MAX_PLAUSIBLE_RAIN_MM, "implausible")
            .when(~lat.between(lat_lo, lat_hi) | ~lon.between(lon_lo, lon_hi), "outside_box"))


def split_quarantine(rain_daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, failing rows with their reason)."""
    tagged = rain_daily.withColumn("__reason", quarantine_reason())
    valid = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).select(
        "station_id", "date", "fetched_at", "rain_mm", F.col("__reason").alias("reason"))
    return valid, bad


def rain_daily_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered station-days that cannot enter the history, with the reason.

    They are written to `out_dir`/quarantine, and the merged history of the valid
    rows to `out_dir`/history (by default a new folder in the checkpoint folder)."""
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/rain-{uuid4().hex}"
    valid, bad = split_quarantine(read_table(spark, data_dir, "rain_daily"))
    bad.write.parquet(f"{out_dir}/quarantine")
    write_merged_history(merge_history(valid), f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/quarantine")


RAIN_DAILY_QUARANTINE_SQL = """
select * from (select station_id, date, fetched_at, rain_mm,
  case when try_strptime(date::varchar, '%Y%m%d') is null then 'bad_date' when rain_mm < 0 then 'fill_value'
       when rain_mm is null then 'null_rain' when rain_mm > 1000 then 'implausible'
       when not (lat between 6 and 37.5) or not (lon between 68 and 97.5) then 'outside_box' end as reason
  from rain_daily) where reason is not null
"""


def site_history(spark: SparkSession, data_dir: str, lat: float | None = None, lon: float | None = None,
                 start: str = "2025-06-01", end: str = "2025-09-30") -> DataFrame:
    """Daily rain rows of one site given by coordinates at 2 decimals, in an
    inclusive date range, by date. Without coordinates the site is that of the
    lowest station_id (its lowest position)."""
    raw = read_table(spark, data_dir, "rain_daily")
    if lat is None or lon is None:
        site = raw.agg(F.min(F.struct("station_id", "lat", "lon")).alias("s")).select(
            F.bround("s.lat", 2).alias("__plat"), F.bround("s.lon", 2).alias("__plon"))
    else:
        site = raw.sparkSession.createDataFrame([(float(lat), float(lon))], "__plat double, __plon double").select(
            F.bround("__plat", 2).alias("__plat"), F.bround("__plon", 2).alias("__plon"))
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    rows = raw.where(F.col("date").between(lo, hi)).join(
        F.broadcast(site), (F.bround("lat", 2) == F.col("__plat")) & (F.bround("lon", 2) == F.col("__plon")))
    return rows.select("station_id", "date", "city", "rain_mm", "source", "fetched_at").orderBy(
        "date", "station_id", "fetched_at")


SITE_HISTORY_SQL = """
with p as (select round_even(lat, 2) plat, round_even(lon, 2) plon from rain_daily order by station_id, lat, lon limit 1)
select station_id, date, city, rain_mm, source, fetched_at from rain_daily, p
where round_even(lat, 2) = plat and round_even(lon, 2) = plon and date between 20250601 and 20250930
order by date, station_id, fetched_at
"""


def city_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and sample standard deviation of daily rain per city."""
    m = merged_history(spark, data_dir)
    return m.groupBy("city").agg(F.avg("rain_mm").alias("mean_mm"), F.max("rain_mm").alias("max_mm"),
                                 F.stddev_samp("rain_mm").alias("std_mm"), F.count("rain_mm").alias("values"))


CITY_RAIN_STATS_SQL = f"""
select city, avg(rain_mm) as mean_mm, max(rain_mm) as max_mm, stddev_samp(rain_mm) as std_mm, count(rain_mm) as values
from ({MERGED_HISTORY_SQL}) group by city
"""


def climate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rain per station against the station's normal for that calendar
    month, as a difference and a z-score."""
    m = merged_history(spark, data_dir)
    monthly = m.groupBy("station_id", (F.col("date") / 10000).cast("int").alias("year"),
                        ((F.col("date") / 100).cast("int") % 100).cast("int").alias("month")).agg(
        # exact decimal sum: equal months compare equal whatever the summation order
        F.sum(F.col("rain_mm").cast("decimal(30,6)")).cast("double").alias("monthly_mm"))
    w = Window.partitionBy("station_id", "month")
    mean = F.avg("monthly_mm").over(w)
    sd = F.stddev_samp("monthly_mm").over(w)
    return monthly.select("station_id", "year", "month", "monthly_mm",
                          (F.col("monthly_mm") - mean).alias("anomaly_mm"),
                          F.when(sd != 0, (F.col("monthly_mm") - mean) / sd).alias("anomaly_z"))


CLIMATE_ANOMALY_SQL = f"""
with m as (select station_id, (date // 10000)::int as year, ((date // 100) % 100)::int as month, sum(rain_mm::decimal(30,6))::double as monthly_mm
  from ({MERGED_HISTORY_SQL}) group by all)
select station_id, year, month, monthly_mm, monthly_mm - avg(monthly_mm) over w as anomaly_mm,
  case when stddev_samp(monthly_mm) over w != 0 then (monthly_mm - avg(monthly_mm) over w) / stddev_samp(monthly_mm) over w end as anomaly_z
from m window w as (partition by station_id, month)
"""


# ---------------------------------------------------------------- windows

def with_rolling(merged: DataFrame) -> DataFrame:
    keys, order = ["station_id"], "date"
    return merged.select(
        "station_id", "date", "rain_mm",
        series.rolling_sum("rain_mm", keys, order, 3, full=False).alias("rain3_mm"),
        series.rolling_sum("rain_mm", keys, order, 7, full=False).alias("rain7_mm"),
        series.rolling_sum("rain_mm", keys, order, 3, full=True).alias("rain3_full"),
        series.rolling_sum("rain_mm", keys, order, 7, full=True).alias("rain7_full"))


def rolling_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3- and 7-row rain sums per station, partial and full-window."""
    return with_rolling(merged_history(spark, data_dir))


ROLLING_RAIN_SQL = f"""
select station_id, date, rain_mm, sum(rain_mm) over w3 as rain3_mm, sum(rain_mm) over w7 as rain7_mm,
  case when count(rain_mm) over w3 = 3 then sum(rain_mm) over w3 end as rain3_full,
  case when count(rain_mm) over w7 = 7 then sum(rain_mm) over w7 end as rain7_full
from ({MERGED_HISTORY_SQL})
window w3 as (partition by station_id order by date rows between 2 preceding and current row),
       w7 as (partition by station_id order by date rows between 6 preceding and current row)
"""


def with_lags(merged: DataFrame) -> DataFrame:
    return merged.select("station_id", "date", "rain_mm",
                         series.lag_value("rain_mm", ["station_id"], "date", 1).alias("rain_lag1"),
                         series.lag_value("rain_mm", ["station_id"], "date", 2).alias("rain_lag2"))


def rain_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain one and two rows earlier for every station-day."""
    return with_lags(merged_history(spark, data_dir))


RAIN_LAGS_SQL = f"""
select station_id, date, rain_mm, lag(rain_mm, 1) over w as rain_lag1, lag(rain_mm, 2) over w as rain_lag2
from ({MERGED_HISTORY_SQL}) window w as (partition by station_id order by date)
"""


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between each station's first and last observation without a row."""
    raw = by_station(read_table(spark, data_dir, "rain_daily")).select("station_id", yyyymmdd_to_date("date").alias("day"))
    return series.missing_days(raw, "station_id", "day").select("station_id", "date", "missing_days")


MISSING_DATES_SQL = """
with o as (select distinct station_id, strptime(date::varchar, '%Y%m%d')::date d from rain_daily),
b as (select station_id, min(d) lo, max(d) hi from o group by 1),
s as (select station_id, unnest(generate_series(lo, hi, interval 1 day))::date d from b),
m as (select * from s except select * from o)
select station_id, d as date, count(*) over (partition by station_id) as missing_days from m
"""


def history_seed(spark: SparkSession, data_dir: str, start: str = "2025-07-01", n: int = 7) -> DataFrame:
    """The n days of rain before `start` per station, in date order, null as 0,
    left-padded with zeros to length n."""
    m = merged_history(spark, data_dir)
    s = dt.date.fromisoformat(start)
    lo = int((s - dt.timedelta(days=n)).strftime("%Y%m%d"))
    hi = int((s - dt.timedelta(days=1)).strftime("%Y%m%d"))
    stations = m.select("station_id").distinct()
    window = m.where(F.col("date").between(lo, hi)).groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("date", F.coalesce("rain_mm", F.lit(0.0)).alias("v")))).alias("__r"))
    vals = F.transform(F.coalesce(F.col("__r"), F.array().cast("array<struct<date:int,v:double>>")), lambda x: x["v"])
    seed = F.concat(F.array_repeat(F.lit(0.0), F.lit(n) - F.size(vals)), vals)
    return stations.join(window, "station_id", "left").select("station_id", seed.alias("seed"))


HISTORY_SEED_SQL = f"""
with m as ({MERGED_HISTORY_SQL}),
w as (select station_id, list(coalesce(rain_mm, 0.0) order by date) r from m where date between 20250624 and 20250630 group by 1)
select s.station_id, list_concat(list_resize([]::double[], 7 - len(coalesce(r, [])), 0.0), coalesce(r, [])) as seed
from (select distinct station_id from m) s left join w using (station_id)
"""


def sequence_samples(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """Fixed-length training samples per station: n previous rows as history,
    the next row as target, [lat, lon] of the station's first row as static."""
    m = merged_history(spark, data_dir).withColumn("rain_mm", F.coalesce("rain_mm", F.lit(0.0)))
    s = series.trailing_samples(m, "station_id", "date", "rain_mm", n, ["lat", "lon"])
    return s.select("station_id", F.col("date").alias("target_date"), "history", "static",
                    F.col("rain_mm").alias("target"))


SEQUENCE_SAMPLES_SQL = f"""
with m as (select station_id, date, coalesce(rain_mm, 0.0) r, lat, lon from ({MERGED_HISTORY_SQL})),
t as (select *, list(r) over (partition by station_id order by date rows between 14 preceding and 1 preceding) h,
  first_value([lat, lon]) over (partition by station_id order by date) st from m)
select station_id, date as target_date, h as history, st as static, r as target from t where len(h) = 14
"""


def rain_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of merged daily station rain."""
    return profile.histogram(merged_history(spark, data_dir).where(F.col("rain_mm").isNotNull()), "rain_mm", bins)


RAIN_HISTOGRAM_SQL = f"""
with v as (select rain_mm x from ({MERGED_HISTORY_SQL}) where rain_mm is not null),
b as (select min(x) lo, max(x) hi from v),
c as (select case when hi = lo then 0 else least(floor((x - lo) / ((hi - lo) / 20)), 19)::int end as bin, count(*) n
  from v, b group by 1)
select g.bin::int as bin, lo + g.bin * (hi - lo) / 20 as lo,
  case when g.bin = 19 then hi else lo + (g.bin + 1) * (hi - lo) / 20 end as hi, coalesce(n, 0) as count
from (select unnest(range(0, 20)) bin) g cross join b left join c on g.bin = c.bin
"""


# ---------------------------------------------------------------- stations and terrain

def station_positions(rain_daily: DataFrame) -> DataFrame:
    """Each station's lowest (lat, lon) and lowest city value."""
    pos = series.first_per_key(rain_daily.select("station_id", "lat", "lon"), ["station_id"],
                               [F.col("lat").asc_nulls_last(), F.col("lon").asc_nulls_last()], ["lat", "lon"])
    city = rain_daily.groupBy("station_id").agg(F.min("city").alias("city"))
    return pos.join(city, "station_id")


def station_terrain(rain_daily: DataFrame, terrain: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nearest terrain point (squared degrees, ties lowest point_id) of each station."""
    pos = station_positions(rain_daily)
    near = nearest.nearest_point(pos, terrain, "lat", "lon", "point_id", "lat", "lon",
                                 cols or ["elevation", "river_distance"])
    return pos.join(near, ["lat", "lon"], "left")


def label_presets(rolling: DataFrame, st_terrain: DataFrame) -> DataFrame:
    d = F.col("river_distance")
    rows = rolling.join(st_terrain.select("station_id", "river_distance", "elevation"), "station_id", "left")
    return rows.select("station_id", "date", "rain_mm", "rain3_mm", "rain7_mm", "river_distance", "elevation", *[
        flood_label(p, F.col("rain_mm"), F.col("rain3_mm"), F.col("rain7_mm"), d).alias(f"{p}_label")
        for p in FLOOD_PRESETS])


def _presets_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "rain_daily")
    return label_presets(with_rolling(merge_history(raw)), station_terrain(raw, read_table(spark, data_dir, "terrain_points")))


PRESET_LABEL_COLUMNS = [f"{p}_label" for p in FLOOD_PRESETS]


def flood_label_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-day labelled with the six flood rules."""
    return _presets_frame(spark, data_dir).select("station_id", "date", *PRESET_LABEL_COLUMNS)


STATION_TERRAIN_CTE = """
st as (select station_id, min((lat, lon)) p from rain_daily group by 1),
nt as (select * from (select station_id, t.point_id, t.elevation, t.river_distance,
  row_number() over (partition by station_id order by (t.lat - p[1])^2 + (t.lon - p[2])^2, t.point_id) k
  from st, terrain_points t) where k = 1)
"""

FLOOD_LABEL_PRESETS_SQL = f"""
with r as ({ROLLING_RAIN_SQL}), {STATION_TERRAIN_CTE}
select r.station_id, date,
  case when rain7_mm > 120 or rain3_mm > 70 or rain_mm > 50 then 1 else 0 end as city_label,
  case when rain7_mm > 80 or rain3_mm > 40 or rain_mm > 25 then 1 else 0 end as sensitive_label,
  case when rain3_mm > 60 or rain7_mm > 120 then 1 else 0 end as grid_label,
  case when coalesce(rain7_mm, rain_mm) * 1000 > 100 or coalesce(rain3_mm, rain_mm) * 1000 > 50 then 1 else 0 end as scaled_label,
  case when rain7_mm > 150 and river_distance < 5000 then 1 else 0 end as riverine_label,
  case when rain_mm > 60 then 1 else 0 end as live_label
from r left join nt on r.station_id = nt.station_id
"""


def risk_scores(presets: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded flood risk label from a min-max scaled risk score."""
    e = F.when(F.col("elevation") == -9999, None).otherwise(F.col("elevation"))
    d = F.when(F.col("river_distance") == -9999, None).otherwise(F.col("river_distance"))
    score = (F.lit(0.3) * F.col("rain3_mm") + F.lit(0.2) * F.col("rain7_mm")
             + F.try_divide(F.lit(50000.0), d + 1) + F.try_divide(F.lit(2000.0), e + 1))
    scored = presets.withColumn("score", score)
    bounds = scored.agg(F.min("score").alias("__lo"), F.max("score").alias("__hi"))
    scaled = F.when(F.col("__hi") > F.col("__lo"),
                    (F.col("score") - F.col("__lo")) / (F.col("__hi") - F.col("__lo")))
    u = unit_draw("station_id", "date", seed=seed)
    return scored.crossJoin(F.broadcast(bounds)).select(
        "station_id", "date", "score", scaled.alias("scaled"),
        F.when(scaled > u, 1).otherwise(0).alias("risk_flood"), "rain_mm", "elevation", *PRESET_LABEL_COLUMNS)


def scored_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_scores(_presets_frame(spark, data_dir))


def risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded flood risk label per station-day from the scaled risk score."""
    return scored_station_days(spark, data_dir).select("station_id", "date", "score", "scaled", "risk_flood")


RISK_LABEL_SQL = f"""
with r as ({ROLLING_RAIN_SQL}), {STATION_TERRAIN_CTE},
s as (select r.station_id, r.date, 0.3 * rain3_mm + 0.2 * rain7_mm
    + case when nullif(river_distance, -9999) + 1 != 0 then 50000.0 / (nullif(river_distance, -9999) + 1) end
    + case when nullif(elevation, -9999) + 1 != 0 then 2000.0 / (nullif(elevation, -9999) + 1) end as score
  from r left join nt on r.station_id = nt.station_id),
b as (select min(score) lo, max(score) hi from s)
select station_id, date, score, case when hi > lo then (score - lo) / (hi - lo) end as scaled,
  case when (case when hi > lo then (score - lo) / (hi - lo) end) >
    (('0x' || substr(md5(station_id::varchar || ':' || date::varchar || ':42'), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)
  then 1 else 0 end as risk_flood
from s, b
"""


def flood_sites_terrain(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations with the most grid-rule flood days, with their nearest terrain."""
    raw = read_table(spark, data_dir, "rain_daily")
    roll = with_rolling(merge_history(raw))
    grid = flood_label("grid", F.col("rain_mm"), F.col("rain3_mm"), F.col("rain7_mm"))
    days = roll.groupBy("station_id").agg(F.sum(grid).cast("long").alias("flood_days"))
    top = profile.rank_rows(days, [F.col("flood_days").desc(), F.col("station_id")], k)
    st = station_terrain(raw, read_table(spark, data_dir, "terrain_points"))
    return top.join(st, "station_id", "left").select(
        "rank", "station_id", "city", "flood_days", "point_id", "elevation", "river_distance")


FLOOD_SITES_TERRAIN_SQL = f"""
with r as ({ROLLING_RAIN_SQL}),
st as (select station_id, min((lat, lon)) p, min(city) city from rain_daily group by 1),
nt as (select * from (select station_id, city, t.point_id, t.elevation, t.river_distance,
  row_number() over (partition by station_id order by (t.lat - p[1])^2 + (t.lon - p[2])^2, t.point_id) k
  from st, terrain_points t) where k = 1),
d as (select station_id, sum(case when rain3_mm > 60 or rain7_mm > 120 then 1 else 0 end) flood_days from r group by 1),
top as (select (row_number() over (order by flood_days desc, station_id))::int as rank, station_id, flood_days
  from d order by flood_days desc, station_id limit 10)
select rank, top.station_id, city, flood_days, point_id, elevation, river_distance from top join nt using (station_id)
"""


# ---------------------------------------------------------------- stand-in evaluation

def _scored_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_station_days(spark, data_dir).select(
        "station_id", "date", F.col("city_label").alias("label"), F.coalesce("scaled", F.lit(0.0)).alias("score"),
        "risk_flood", *PRESET_LABEL_COLUMNS)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion matrix and per-class metrics of the scaled risk score against
    the city flood rule."""
    return metrics.confusion_metrics(_scored_presets(spark, data_dir), "label", "score", threshold)


_SCORED_ROWS = f"""
with rl as ({RISK_LABEL_SQL}), fp as ({FLOOD_LABEL_PRESETS_SQL})
select fp.*, rl.risk_flood, coalesce(rl.scaled, 0.0) as score from fp join rl using (station_id, date)
"""

CLASSIFICATION_METRICS_SQL = f"""
with s as ({_SCORED_ROWS}),
c as (select count(*) filter (where city_label = 1 and score >= 0.5) tp, count(*) filter (where city_label = 0 and score >= 0.5) fp,
  count(*) filter (where city_label = 0 and score < 0.5) tn, count(*) filter (where city_label = 1 and score < 0.5) fn,
  avg(-(city_label * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - city_label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) ll from s),
m as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end p1, case when tp + fn = 0 then 0 else tp / (tp + fn) end r1,
  case when tn + fn = 0 then 0 else tn / (tn + fn) end p0, case when tn + fp = 0 then 0 else tn / (tn + fp) end r0 from c)
select tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) as accuracy, p1 as precision_1, r1 as recall_1,
  case when p1 + r1 = 0 then 0 else 2 * p1 * r1 / (p1 + r1) end as f1_1, p0 as precision_0, r0 as recall_0,
  case when p0 + r0 = 0 then 0 else 2 * p0 * r0 / (p0 + r0) end as f1_0, ll as log_loss from m
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and area of the scaled risk score against the city flood rule."""
    return metrics.roc_points(_scored_presets(spark, data_dir), "label", "score")


ROC_CURVE_SQL = f"""
with s as ({_SCORED_ROWS}),
c as (select score, count(*) filter (where city_label = 1) pos, count(*) filter (where city_label = 0) neg from s group by 1),
t as (select sum(pos) P, sum(neg) N from c),
k as (select score, pos, neg, sum(pos) over (order by score desc) tp, sum(neg) over (order by score desc) fpc from c),
a as (select sum(neg / N * (2 * tp - pos) / P / 2) auc from k, t)
select score::double as threshold, fpc / N as fpr, tp / P as tpr, case when P > 0 and N > 0 then auc end as auc from k, t, a
union all select null, 0.0, 0.0, case when P > 0 and N > 0 then auc end from t, a
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six flood rules compared as classifiers of the seeded risk label,
    ranked by ROC AUC, then accuracy, then name."""
    s = _scored_presets(spark, data_dir)
    long = s.select(F.col("risk_flood").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(p).alias("model"), F.col(f"{p}_label").cast("double").alias("score")) for p in FLOOD_PRESETS])))
    cm = metrics.confusion_metrics(long, "label", "score", 0.5, keys=["model"], with_log_loss=False)
    auc = metrics.roc_points(long, "label", "score", keys=["model"]).groupBy("model").agg(F.first("auc").alias("auc"))
    out = cm.join(auc, "model").select("model", "accuracy", F.col("precision_1").alias("precision"),
                                      F.col("recall_1").alias("recall"), F.col("f1_1").alias("f1"), "auc")
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("accuracy").desc(), F.col("model"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


MODEL_COMPARISON_SQL = f"""
with s as ({_SCORED_ROWS}),
l as (select risk_flood y, unnest([{{'model': 'city', 's': city_label}}, {{'model': 'sensitive', 's': sensitive_label}},
  {{'model': 'grid', 's': grid_label}}, {{'model': 'scaled', 's': scaled_label}}, {{'model': 'riverine', 's': riverine_label}},
  {{'model': 'live', 's': live_label}}]) u from s),
x as (select u.model, u.s::double sc, y from l),
c as (select model, count(*) filter (where y = 1 and sc >= 0.5) tp, count(*) filter (where y = 0 and sc >= 0.5) fp,
  count(*) filter (where y = 0 and sc < 0.5) tn, count(*) filter (where y = 1 and sc < 0.5) fn from x group by 1),
g as (select model, sc, count(*) filter (where y = 1) pos, count(*) filter (where y = 0) neg from x group by 1, 2),
k as (select model, sc, pos, neg, sum(pos) over (partition by model order by sc desc) tpc,
  sum(neg) over (partition by model order by sc desc) fpc, sum(pos) over (partition by model) P, sum(neg) over (partition by model) N from g),
a as (select model, case when max(P) > 0 and max(N) > 0 then sum(neg / N * (2 * tpc - pos) / P / 2) end auc from k group by 1),
m as (select c.model, (tp + tn) / (tp + fp + tn + fn) accuracy, case when tp + fp = 0 then 0 else tp / (tp + fp) end p,
  case when tp + fn = 0 then 0 else tp / (tp + fn) end r, auc from c join a using (model))
select model, accuracy, p as precision, r as recall, case when p + r = 0 then 0 else 2 * p * r / (p + r) end as f1, auc,
  (row_number() over (order by auc desc nulls last, accuracy desc, model))::int as rank from m
"""


def _lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_lags(spark, data_dir).where(F.col("rain_mm").isNotNull() & F.col("rain_lag1").isNotNull())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of yesterday's rain as a forecast of today's."""
    return metrics.regression_metrics(_lag_pairs(spark, data_dir), "rain_mm", "rain_lag1")


REGRESSION_METRICS_SQL = f"""
with p as (select rain_mm a, rain_lag1 p, rain_mm - rain_lag1 e from ({RAIN_LAGS_SQL}) where rain_mm is not null and rain_lag1 is not null)
select count(*) as n, avg(abs(e)) as mae, avg(e * e) as mse, sqrt(avg(e * e)) as rmse,
  case when var_pop(a) * count(*) > 0 then 1 - sum(e * e) / (var_pop(a) * count(*)) end as r2,
  avg(e) as resid_mean, stddev_pop(e) as resid_std from p
"""


def pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile loss of naive 10/50/90 % forecasts built from yesterday's rain."""
    p = _lag_pairs(spark, data_dir).select(
        "rain_mm", (F.col("rain_lag1") * 0.5).alias("q10"), F.col("rain_lag1").alias("q50"),
        F.greatest(F.col("rain_lag1") * 2, F.col("rain_lag1")).alias("q90"))
    return metrics.pinball_loss(p, "rain_mm", {0.1: "q10", 0.5: "q50", 0.9: "q90"})


PINBALL_LOSS_SQL = f"""
with p as (select rain_mm a, 0.5 * rain_lag1 q10, rain_lag1 q50, greatest(2 * rain_lag1, rain_lag1) q90
  from ({RAIN_LAGS_SQL}) where rain_mm is not null and rain_lag1 is not null),
l as (select greatest(0.1 * (a - q10), -0.9 * (a - q10)) l10, greatest(0.5 * (a - q50), -0.5 * (a - q50)) l50,
  greatest(0.9 * (a - q90), -0.1 * (a - q90)) l90 from p)
select count(*) as n, avg((l10 + l50 + l90) / 3) as loss, avg(l10) as loss_q10, avg(l50) as loss_q50, avg(l90) as loss_q90 from l
"""


def station_city_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every terrain point named after the city whose mean station position is nearest."""
    raw = read_table(spark, data_dir, "rain_daily")
    centres = raw.where(F.col("city").isNotNull()).groupBy("city").agg(F.avg("lat").alias("clat"), F.avg("lon").alias("clon"))
    pts = read_table(spark, data_dir, "terrain_points")
    near = nearest.nearest_point(pts, centres, "lat", "lon", "city", "clat", "clon", [])
    return pts.join(near, ["lat", "lon"], "left").select("point_id", "city", "d2")


STATION_CITY_MAPPING_SQL = """
with c as (select city, avg(lat) clat, avg(lon) clon from rain_daily where city is not null group by 1)
select point_id, city, d2 from (select p.point_id, c.city, (c.clat - p.lat)^2 + (c.clon - p.lon)^2 d2,
  row_number() over (partition by p.point_id order by (c.clat - p.lat)^2 + (c.clon - p.lon)^2, c.city) k
  from terrain_points p, c) where k = 1
"""


def nearest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place with the whole merged daily series of its nearest station."""
    raw = read_table(spark, data_dir, "rain_daily")
    stations = station_positions(raw)
    places = read_table(spark, data_dir, "places").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = nearest.nearest_point(places, stations, "lat", "lon", "station_id", "lat", "lon", [])
    pairs = places.join(near, ["lat", "lon"]).select("place_id", "station_id")
    return pairs.join(merge_history(raw).select("station_id", "date", "rain_mm"), "station_id").select(
        "place_id", "station_id", "date", "rain_mm")


NEAREST_SERIES_SQL = f"""
with st as (select station_id, min((lat, lon)) p from rain_daily group by 1),
np as (select * from (select pl.place_id, st.station_id,
  row_number() over (partition by pl.place_id order by (p[1] - pl.lat)^2 + (p[2] - pl.lon)^2, st.station_id) k
  from places pl, st where pl.lat is not null and pl.lon is not null) where k = 1)
select np.place_id, np.station_id, m.date, m.rain_mm from np join ({MERGED_HISTORY_SQL}) m on np.station_id = m.station_id
"""


# Normal daily rain (mm) by calendar month, January to December: the last fallback.
MONTHLY_NORMAL_RAIN_MM = [0.3, 0.2, 0.1, 0.2, 1.5, 15, 25, 22, 10, 2, 0.5, 0.2]


def analog_series(spark: SparkSession, data_dir: str, start: str = "2026-06-01", end: str = "2026-06-30",
                  base_year: int = 2024) -> DataFrame:
    """A future daily rain series per station: each day takes the rain of the same
    month and day of a base year (29 February that of the 28th in a common year),
    else the station's own mean for the calendar month, else the monthly normal. A
    trailing 3-row sum is added."""
    m = merged_history(spark, data_dir).where(F.col("rain_mm").isNotNull())
    span = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    day = F.add_months("date", 12 * (F.lit(base_year) - F.year("date")))
    spine = merged_history(spark, data_dir).select("station_id").distinct().select("station_id", F.explode(span).alias("date")).select(
        "station_id", F.col("date").alias("day"), F.month("date").alias("month"), F.date_format(day, "yyyyMMdd").cast("int").alias("date"))
    base = m.where(F.floor(F.col("date") / 10000) == base_year).select("station_id", "date", F.col("rain_mm").alias("same_day"))
    monthly = m.groupBy("station_id", (F.floor(F.col("date") / 100) % 100).cast("int").alias("month")).agg(F.avg("rain_mm").alias("own_mean"))
    normals = F.element_at(F.array(*[F.lit(float(v)) for v in MONTHLY_NORMAL_RAIN_MM]), F.col("month"))
    source = F.when(F.col("same_day").isNotNull(), "analog").when(F.col("own_mean").isNotNull(), "monthly").otherwise("normal")
    out = spine.join(base, ["station_id", "date"], "left").join(monthly, ["station_id", "month"], "left").select(
        "station_id", F.col("day").alias("date"), F.coalesce("same_day", "own_mean", normals).alias("rain_mm"), source.alias("source"))
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(-2, 0)
    return out.withColumn("rain3_mm", F.sum("rain_mm").over(w))
