"""Station-day feature tables for downstream models, and overviews of them.

`rain_daily_features` is the one keyed table: merged rain, rolling sums, lags and
terrain per station and day. The other jobs clean it, or summarise it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.functions.rules import flood_label, nan_as_null
from floodlens.operators import clean, profile, series
from floodlens.plans import history
from floodlens.session import checkpoint_dir
from floodlens.sources.tables import read_table

TERRAIN_COLUMNS = ["elevation", "slope", "river_distance", "landcover"]


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


# ---------------------------------------------------------------- feature table

def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and day of the merged history with its rolling rain
    sums, lags and the station's terrain; invalid terrain values are null."""
    raw = read_table(spark, data_dir, "rain_daily")
    merged = history.merge_history(raw).withColumn("rain_mm", nan_as_null("rain_mm"))
    keys, order = ["station_id"], "date"
    rain = merged.select(
        "station_id", "date", "city", "lat", "lon", "rain_mm",
        series.rolling_sum("rain_mm", keys, order, 3, full=False).alias("rain3_mm"),
        series.rolling_sum("rain_mm", keys, order, 7, full=False).alias("rain7_mm"),
        series.lag_value("rain_mm", keys, order, 1).alias("rain_lag1"),
        series.lag_value("rain_mm", keys, order, 2).alias("rain_lag2"))

    def valid(name: str) -> F.Column:
        return F.nullif(nan_as_null(name), F.lit(-9999.0))

    terrain = history.station_terrain(raw, read_table(spark, data_dir, "terrain_points"), TERRAIN_COLUMNS).select(
        "station_id", "point_id", valid("elevation").alias("elevation_m"), valid("slope").alias("slope"),
        valid("river_distance").alias("distance_to_river_m"),
        F.when(~F.col("landcover").isin(0, -9999), F.col("landcover")).alias("landcover"))
    return rain.join(terrain, "station_id", "left")


def rain_daily_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The station-day feature table, written to `out_dir` (by default a new folder
    in the checkpoint folder) and read back."""
    out_dir = out_dir or new_folder(spark, "rain-features")
    station_days(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


RAIN_DAILY_FEATURES_SQL = f"""
with m as (select * replace (nullif(rain_mm, 'nan'::double) as rain_mm) from ({history.MERGED_HISTORY_SQL})),
st as (select station_id, min((lat, lon)) p from rain_daily group by 1),
nt as (select * from (select station_id, t.*, row_number() over (partition by station_id
    order by (t.lat - p[1])^2 + (t.lon - p[2])^2, t.point_id) k from st, terrain_points t) where k = 1)
select m.station_id, m.date, m.city, m.lat, m.lon, rain_mm, sum(rain_mm) over w3 as rain3_mm, sum(rain_mm) over w7 as rain7_mm,
  lag(rain_mm, 1) over w as rain_lag1, lag(rain_mm, 2) over w as rain_lag2, point_id,
  nullif(nullif(elevation, 'nan'::double), -9999) as elevation_m, nullif(nullif(slope, 'nan'::double), -9999) as slope,
  nullif(nullif(river_distance, 'nan'::double), -9999) as distance_to_river_m, nullif(nullif(landcover, 0), -9999) as landcover
from m left join nt on m.station_id = nt.station_id
window w as (partition by m.station_id order by m.date),
  w3 as (partition by m.station_id order by m.date rows between 2 preceding and current row),
  w7 as (partition by m.station_id order by m.date rows between 6 preceding and current row)
"""


# ---------------------------------------------------------------- cleaned training rows

def clean_station_days(days: DataFrame) -> DataFrame:
    """Labelled station-days with outliers capped and rows without valid terrain
    left out."""
    labelled = days.withColumn("flood", flood_label("grid", F.col("rain_mm"), F.col("rain3_mm"), F.col("rain7_mm")))
    return clean.clean_training(labelled, distance="distance_to_river_m", elevation="elevation_m").select(
        "station_id", "date", "lat", "lon", "rain_mm", "rain3_mm", "rain7_mm", "elevation_m", "distance_to_river_m",
        F.col("rain3_mm_log1p").alias("log_rain3"), F.col("rain7_mm_log1p").alias("log_rain7"), "flood")


def training_rows_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows for a flood model. `out_dir` (by default a new folder in the
    checkpoint folder) gets them as `rows`, and as `report` the rows kept per label."""
    out_dir = out_dir or new_folder(spark, "training-rows")
    clean_station_days(station_days(spark, data_dir)).write.parquet(f"{out_dir}/rows")
    kept = spark.read.parquet(f"{out_dir}/rows")
    kept.groupBy("flood").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out_dir}/report")
    return kept


TRAINING_ROWS_CLEAN_SQL = f"""
with f as ({RAIN_DAILY_FEATURES_SQL}),
c as (select station_id, date, lat, lon, rain_mm, case when rain3_mm > 5000 then 5000 else rain3_mm end as rain3_mm,
  case when rain7_mm > 10000 then 10000 else rain7_mm end as rain7_mm, greatest(0.0, least(1000.0, elevation_m)) as elevation_m,
  least(500000.0, distance_to_river_m) as distance_to_river_m, case when rain3_mm > 60 or rain7_mm > 120 then 1 else 0 end as flood
  from f where elevation_m is not null and distance_to_river_m > 0)
select * exclude (flood), ln(1 + rain3_mm) as log_rain3, ln(1 + rain7_mm) as log_rain7, flood from c
"""


# ---------------------------------------------------------------- overviews

def elevation_rain_density(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Station-days counted on a grid of elevation and daily rain."""
    days = station_days(spark, data_dir).where("elevation_m is not null and rain_mm is not null")
    grid = profile.density_grid(days, "elevation_m", "rain_mm", bins)
    return grid.select(F.col("x_bin").alias("elevation_bin"), F.col("y_bin").alias("rain_bin"),
                       F.col("x_from").alias("elevation_from"), F.col("y_from").alias("rain_from"), "rows")


ELEVATION_RAIN_DENSITY_SQL = f"""
with f as (select elevation_m x, rain_mm y from ({RAIN_DAILY_FEATURES_SQL}) where elevation_m is not null and rain_mm is not null),
b as (select min(x) x0, max(x) x1, min(y) y0, max(y) y1 from f),
g as (select case when x1 = x0 then 0 else least(29, floor(30 * (x - x0) / (x1 - x0))) end::int as elevation_bin,
  case when y1 = y0 then 0 else least(29, floor(30 * (y - y0) / (y1 - y0))) end::int as rain_bin, x0, x1, y0, y1 from f, b)
select elevation_bin, rain_bin, x0 + elevation_bin * (x1 - x0) / 30 as elevation_from, y0 + rain_bin * (y1 - y0) / 30 as rain_from,
  count(*) as rows from g group by all
"""

# Elevation bands in metres, above the lower and up to the upper bound.
ELEVATION_BANDS = {"Lowland": (-1.0, 20.0), "Midland": (20.0, 100.0), "Highland": (100.0, 1000.0)}


def risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flood risk (0–100), rows per risk level and the trend of risk with rain,
    over all scored station-days and per elevation band."""
    scored = history.scored_station_days(spark, data_dir).where(F.col("scaled").isNotNull())
    height = F.col("elevation")
    band = F.lit(None).cast("string")
    for name, (above, upto) in ELEVATION_BANDS.items():
        band = F.when((height > above) & (height <= upto), F.lit(name)).otherwise(band)
    rows = scored.select((F.col("scaled") * 100).alias("risk"), nan_as_null("rain_mm").alias("rain_mm"),
                         F.explode(F.array_compact(F.array(F.lit("All"), band))).alias("band"))
    found = profile.risk_overview(rows, "risk", "rain_mm", ["band"])
    bands = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in ["All", *ELEVATION_BANDS]])).alias("band"))
    return bands.join(found, "band", "left").select(
        "band", *[F.coalesce(c, F.lit(0)).alias(c) if c in ("rows", "low", "warning", "critical") else c
                  for c in found.columns if c != "band"])


RISK_OVERVIEW_SQL = f"""
with {history.STATION_TERRAIN_CTE},
s as (select 100 * scaled as risk, r.rain_mm, elevation from ({history.RISK_LABEL_SQL}) l join ({history.ROLLING_RAIN_SQL}) r
  using (station_id, date) left join nt on l.station_id = nt.station_id where scaled is not null),
b as (select * from (values ('All', null, null), ('Lowland', -1, 20), ('Midland', 20, 100), ('Highland', 100, 1000)) t(band, lo, hi)),
j as (select band, risk, rain_mm from b left join s on lo is null or (elevation > lo and elevation <= hi))
select band, count(risk) as rows, avg(risk) as mean_risk, count(*) filter (where risk <= 50) as low,
  count(*) filter (where risk > 50 and risk <= 80) as warning, count(*) filter (where risk > 80) as critical,
  case when min(rain_mm) < max(rain_mm) then regr_slope(risk, rain_mm) end as slope,
  case when min(rain_mm) < max(rain_mm) then regr_intercept(risk, rain_mm) end as intercept
from j group by band
"""


def rain_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of weekly rain, on flood days (over 60 mm in 3 rows or 120 mm in
    7) against other days, and per city and calendar month."""
    keys, day = ["station_id"], "date"
    sums = history.merged_history(spark, data_dir).select(
        "city", F.substring(F.col("date").cast("string"), 5, 2).alias("month"),
        *(F.round(series.rolling_sum("rain_mm", keys, day, n, full=False), 6).alias(f"rain{n}") for n in (3, 7)))
    flood = F.coalesce((F.col("rain3") > 60) | (F.col("rain7") > 120), F.lit(False))
    groups = F.array(F.struct(F.lit("flood").alias("grouping"), F.when(flood, "1").otherwise("0").alias("label")),
                     F.struct(F.lit("city month").alias("grouping"), F.concat_ws(" ", "city", "month").alias("label")))
    return profile.box_plots(sums.where("rain7 is not null").select("rain7", F.inline(groups)), ["grouping", "label"], "rain7")


RAIN_BOX_PLOTS_SQL = f"""
with m as ({history.MERGED_HISTORY_SQL}),
r as (select city, substr(date::varchar, 5, 2) as month, round(sum(rain_mm) over w3, 6) r3, round(sum(rain_mm) over w7, 6) v from m
  window w3 as (partition by station_id order by date rows between 2 preceding and current row),
         w7 as (partition by station_id order by date rows between 6 preceding and current row)),
g as (select 'flood' as grouping, case when r3 > 60 or v > 120 then '1' else '0' end as label, v from r where v is not null
  union all select 'city month', city || ' ' || month, v from r where v is not null),
q as (select grouping, label, count(*) n, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.5) q2, quantile_cont(v, 0.75) q3 from g group by all),
f as (select g.*, n, q1, q2, q3, v between q1 - 1.5 * (q3 - q1) - 1e-6 and q3 + 1.5 * (q3 - q1) + 1e-6 as inside from g join q using (grouping, label))
select grouping, label, n as values, q1, q2 as median, q3, least(min(v) filter (inside), q1) as whisker_low,
  greatest(max(v) filter (inside), q3) as whisker_high, count(*) filter (not inside) as outliers
from f group by grouping, label, n, q1, q2, q3
"""
