"""The city flood table: landed daily rainfall maps → one row per place and
day with rolling sums, lags and the city flood rule; and the reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlens.functions.hashing import unit_draw
from floodlens.functions.rules import flood_label, monsoon
from floodlens.operators import profile, series
from floodlens.plans import feeds
from floodlens.sources import payloads as pl
from floodlens.sources.sinks import replace_table, stored_table
from floodlens.sources.tables import read_table

CITY_FLOOD_COLUMNS = ["place_id", "city", "date", "year", "month", "day_of_year", "monsoon", "rain_mm", "rain3_mm",
                      "rain7_mm", "rain_lag1", "rain_lag2", "flood"]


def build_city_flood_table(payloads: DataFrame, places: DataFrame) -> DataFrame:
    """Daily rain per place from daily_map payloads (earliest delivery wins,
    then lowest payload_id; negative fill values are null), with full-window
    3- and 7-row sums, two lags and the city flood rule; incomplete rows dropped."""
    e = pl.daily_map_entries(payloads).where(F.col("date").isNotNull())
    best = series.first_per_key(e, ["place_id", "date"], [F.col("fetched_at"), F.col("payload_id")], ["rain_mm"])
    daily = best.select("place_id", "date",
                        F.when(F.col("rain_mm") < 0, F.lit(None).cast("double")).otherwise(F.col("rain_mm")).alias("rain_mm"))
    keys = ["place_id"]
    feats = daily.select(
        "place_id", "date", "rain_mm",
        series.rolling_sum("rain_mm", keys, "date", 3, full=True).alias("rain3_mm"),
        series.rolling_sum("rain_mm", keys, "date", 7, full=True).alias("rain7_mm"),
        series.lag_value("rain_mm", keys, "date", 1).alias("rain_lag1"),
        series.lag_value("rain_mm", keys, "date", 2).alias("rain_lag2"))
    labelled = feats.withColumn("flood", flood_label("city", F.col("rain_mm"), F.col("rain3_mm"), F.col("rain7_mm")))
    complete = labelled.dropna(subset=["rain_mm", "rain3_mm", "rain7_mm", "rain_lag1", "rain_lag2"])
    names = places.select("place_id", F.trim("city").alias("city"))
    return complete.join(names, "place_id", "left").select(
        "place_id", "city", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofyear("date").alias("day_of_year"), monsoon(F.month("date")).alias("monsoon"),
        "rain_mm", "rain3_mm", "rain7_mm", "rain_lag1", "rain_lag2", F.col("flood").cast("int").alias("flood"))


def city_flood_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_city_flood_table(read_table(spark, data_dir, "payloads"), read_table(spark, data_dir, "places"))


def city_flood_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-place daily rain table with rolling sums, lags and the city flood rule."""
    return city_flood_frame(spark, data_dir)


CITY_FLOOD_FRAME_SQL = f"""
with e as ({feeds.DAILY_MAP_ROWS_SQL}),
b as (select place_id, date, case when rain_mm < 0 then null else rain_mm end rain_mm from (
  select *, row_number() over (partition by place_id, date order by fetched_at, payload_id) rn from e where date is not null)
  where rn = 1),
w as (select place_id, date, rain_mm,
  case when count(rain_mm) over w3 = 3 then sum(rain_mm) over w3 end rain3_mm,
  case when count(rain_mm) over w7 = 7 then sum(rain_mm) over w7 end rain7_mm,
  lag(rain_mm, 1) over w rain_lag1, lag(rain_mm, 2) over w rain_lag2 from b
  window w as (partition by place_id order by date),
    w3 as (partition by place_id order by date rows between 2 preceding and current row),
    w7 as (partition by place_id order by date rows between 6 preceding and current row))
select w.place_id, trim(p.city) as city, date, year(date)::int as year, month(date)::int as month,
  dayofyear(date)::int as day_of_year, month(date) in (6, 7, 8, 9) as monsoon, rain_mm, rain3_mm, rain7_mm,
  rain_lag1, rain_lag2, (case when rain7_mm > 120 or rain3_mm > 70 or rain_mm > 50 then 1 else 0 end)::int as flood
from w left join places p on w.place_id = p.place_id
where rain_mm is not null and rain3_mm is not null and rain7_mm is not null and rain_lag1 is not null and rain_lag2 is not null
"""
CITY_FLOOD_TABLE_SQL = CITY_FLOOD_FRAME_SQL


def merge_into_stored(new: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """Union new rows into the stored table; a stored row wins over a new row
    with the same key, so reruns never rewrite history."""
    if stored is None:
        return new
    tagged = stored.select(*new.columns).withColumn("__prio", F.lit(0)).unionByName(
        new.withColumn("__prio", F.lit(1)))
    rest = [c for c in new.columns if c not in keys]
    best = tagged.groupBy(*keys).agg(F.min(F.struct("__prio", *rest)).alias("__b"))
    return best.select(*keys, *[F.col(f"__b.{c}").alias(c) for c in rest]).select(*new.columns)


def update_city_flood_table(spark: SparkSession, data_dir: str, table_path: str, staging_root: str) -> DataFrame:
    """Parse, label and merge the landed payloads into the stored table at
    `table_path` (partitioned by year). The merged table is staged first and
    then swapped in, so a rerun after a stop leaves the same table."""
    new = city_flood_frame(spark, data_dir)
    merged = merge_into_stored(new, stored_table(spark, table_path), ["place_id", "date"])
    replace_table(merged, table_path, staging_root, ["year"])
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------- reports

def split_column(seed: int = 42, test_fraction: float = 0.2) -> F.Column:
    draw = unit_draw(F.col("place_id"), F.date_format("date", "yyyy-MM-dd"), seed=seed)
    return F.when(draw < test_fraction, "test").otherwise("train")


def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable train/test split of the city flood table by a seeded key hash."""
    return city_flood_frame(spark, data_dir).select("place_id", "date", split_column(seed, test_fraction).alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
select place_id, date, case when (('0x' || substr(md5(place_id::varchar || ':' || strftime(date, '%Y-%m-%d') || ':42'), 1, 8))::UBIGINT::DOUBLE
  / 4294967296.0) < 0.2 then 'test' else 'train' end as split from ({CITY_FLOOD_FRAME_SQL})
"""


def flood_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k places with the most flood days in the city flood table."""
    t = city_flood_frame(spark, data_dir)
    per = t.groupBy("place_id").agg(F.sum("flood").cast("long").alias("flood_days"), F.count(F.lit(1)).alias("days"),
                                    F.min("city").alias("city"))
    top = profile.rank_rows(per, [F.col("flood_days").desc(), F.col("place_id")], k)
    return top.select("rank", "place_id", "city", "flood_days", "days")


FLOOD_LEADERBOARD_SQL = f"""
select (row_number() over (order by flood_days desc, place_id))::int as rank, place_id, city, flood_days, days from (
  select place_id, min(city) city, sum(flood)::bigint flood_days, count(*) as days from ({CITY_FLOOD_FRAME_SQL}) group by 1)
order by flood_days desc, place_id limit 10
"""


def monthly_flood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rain and flood rate by calendar month over the city flood table."""
    t = city_flood_frame(spark, data_dir)
    return t.groupBy("month").agg(F.avg("rain_mm").alias("mean_rain_mm"), F.avg("flood").alias("flood_rate"),
                                  F.sum("flood").cast("long").alias("flood_days"), F.count(F.lit(1)).alias("rows"))


MONTHLY_FLOOD_PROFILE_SQL = f"""
select month, avg(rain_mm) as mean_rain_mm, avg(flood) as flood_rate, sum(flood)::bigint as flood_days, count(*) as rows
from ({CITY_FLOOD_FRAME_SQL}) group by month
"""


def rain_range_summary(spark: SparkSession, data_dir: str, start: str = "2025-06-01", end: str = "2025-09-30") -> DataFrame:
    """Per place over a date range: total and peak rain, first peak date, wet
    days, flood days and days."""
    t = city_flood_frame(spark, data_dir).where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return t.groupBy("place_id").agg(
        F.sum("rain_mm").alias("total_mm"), F.max("rain_mm").alias("peak_mm"),
        F.min(F.struct((-F.col("rain_mm")).alias("r"), "date"))["date"].alias("peak_date"),
        F.count_if(F.col("rain_mm") > 1).alias("wet_days"), F.sum("flood").cast("long").alias("flood_days"),
        F.count(F.lit(1)).alias("days"))


RAIN_RANGE_SUMMARY_SQL = f"""
with t as (select * from ({CITY_FLOOD_FRAME_SQL}) where date between date '2025-06-01' and date '2025-09-30')
select place_id, sum(rain_mm) as total_mm, max(rain_mm) as peak_mm, arg_min(date, (-rain_mm, date)) as peak_date,
  count(*) filter (where rain_mm > 1) as wet_days, sum(flood)::bigint as flood_days, count(*) as days from t group by 1
"""


def population_quartile_flood_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood rate of places grouped into population quartiles (Low, Medium,
    High, Metro), bins right-closed on exact quartile edges."""
    t = city_flood_frame(spark, data_dir)
    places = read_table(spark, data_dir, "places").where(F.col("population").isNotNull()).select("place_id", "population")
    seen = places.join(t.select("place_id").distinct(), "place_id", "left_semi")
    edges = seen.agg(*[F.percentile("population", q).alias(f"e{i}") for i, q in enumerate([0.25, 0.5, 0.75], 1)])
    pop = F.col("population")
    band = (F.when(pop <= F.col("e1"), "Low").when(pop <= F.col("e2"), "Medium")
            .when(pop <= F.col("e3"), "High").otherwise("Metro"))
    banded = seen.crossJoin(F.broadcast(edges)).select("place_id", band.alias("band"))
    rows = t.select("place_id", "flood").join(banded, "place_id")
    return rows.groupBy("band").agg(F.count_distinct("place_id").alias("places"), F.count(F.lit(1)).alias("rows"),
                                    F.avg("flood").alias("flood_rate"))


POPULATION_QUARTILE_FLOOD_RATE_SQL = f"""
with t as ({CITY_FLOOD_FRAME_SQL}),
s as (select place_id, population from places where population is not null and place_id in (select place_id from t)),
e as (select quantile_cont(population, 0.25) e1, quantile_cont(population, 0.5) e2, quantile_cont(population, 0.75) e3 from s),
b as (select place_id, case when population <= e1 then 'Low' when population <= e2 then 'Medium'
  when population <= e3 then 'High' else 'Metro' end band from s, e)
select band, count(distinct t.place_id) as places, count(*) as rows, avg(flood) as flood_rate
from t join b on t.place_id = b.place_id group by band
"""
