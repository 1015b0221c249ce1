"""Domain rules as Column expressions: classes, flood labels, alerts, calendars.

All comparisons are strict where the rule says so; a comparison against a null
is false, so a rule never fires on missing data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_true(cond: Column) -> Column:
    """Null-safe truth: null counts as false."""
    return F.coalesce(cond, F.lit(False))


def flag(cond: Column) -> Column:
    """0/1 integer from a condition, null as 0."""
    return F.when(is_true(cond), 1).otherwise(0)


def clean_number(x: Column | str) -> Column:
    """NaN and infinities become null."""
    c = _c(x)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def nan_as_null(x: Column | str) -> Column:
    """NaN becomes null, infinities stay."""
    return F.nullif(_c(x), F.lit(float("nan")))


# Rain intensity classes (mm per reading); a bound belongs to the lower class.
RAIN_CLASS_BOUNDS = [(50.0, "Very Heavy"), (20.0, "Heavy"), (5.0, "Moderate")]


def rain_class(mm: Column | str) -> Column:
    c = _c(mm)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for bound, label in RAIN_CLASS_BOUNDS:
        expr = expr.when(c > bound, F.lit(label))
    return expr.otherwise(F.lit("Light"))


# River discharge status (m³/s); a bound belongs to the lower class.
RIVER_DANGER_M3S = 50.0
RIVER_WARNING_M3S = 15.0


def river_status(level: Column | str) -> Column:
    c = F.coalesce(_c(level), F.lit(0.0))
    return (
        F.when(c > RIVER_DANGER_M3S, F.lit("Above Danger"))
        .when(c > RIVER_WARNING_M3S, F.lit("Warning"))
        .otherwise(F.lit("Normal"))
    )


def alert_level(p: Column | str) -> Column:
    """Four-level alert from a flood probability."""
    c = _c(p)
    return (
        F.when(c > 0.8, F.lit("CRITICAL"))
        .when(c > 0.6, F.lit("WARNING"))
        .when(c > 0.3, F.lit("WATCH"))
        .otherwise(F.lit("SAFE"))
    )


def alert_recipients(level: Column | str) -> Column:
    c = _c(level)
    return F.when(c.isin("CRITICAL", "WARNING"), F.lit("responders")).otherwise(F.lit("monitoring"))


def risk_level(p: Column | str, threshold: float = 0.5) -> Column:
    """LOW unless p exceeds the threshold; then HIGH, SIGNIFICANT or MODERATE."""
    c = _c(p)
    return (
        F.when(~is_true(c > threshold), F.lit("LOW"))
        .when(c > 0.8, F.lit("HIGH"))
        .when(c > 0.6, F.lit("SIGNIFICANT"))
        .otherwise(F.lit("MODERATE"))
    )


# Flood label presets: (name, rule). Each rule takes rain, rain3, rain7 and
# river distance columns and gives a 0/1 label; comparisons are strict.
def flood_label(preset: str, rain: Column, rain3: Column, rain7: Column, river_distance: Column | None = None) -> Column:
    if preset == "city":
        cond = is_true(rain7 > 120) | is_true(rain3 > 70) | is_true(rain > 50)
    elif preset == "sensitive":
        cond = is_true(rain7 > 80) | is_true(rain3 > 40) | is_true(rain > 25)
    elif preset == "grid":
        cond = is_true(rain3 > 60) | is_true(rain7 > 120)
    elif preset == "scaled":
        r7 = F.coalesce(rain7, rain)
        r3 = F.coalesce(rain3, rain)
        cond = is_true(r7 * 1000 > 100) | is_true(r3 * 1000 > 50)
    elif preset == "riverine":
        if river_distance is None:
            raise ValueError("riverine preset needs a river distance column")
        cond = is_true(rain7 > 150) & is_true(river_distance < 5000)
    elif preset == "live":
        cond = is_true(rain > 60)
    else:
        raise ValueError(f"unknown flood preset {preset!r}")
    return F.when(cond, 1).otherwise(0)


FLOOD_PRESETS = ["city", "sensitive", "grid", "scaled", "riverine", "live"]


def drainage_capacity(rain_mm: Column | str, base: Column | float = 85.0) -> Column:
    """max(10, base − trunc(rain/5)): remaining drain capacity in percent."""
    base_c = base if isinstance(base, Column) else F.lit(base)
    return F.greatest(F.lit(10), (base_c - (_c(rain_mm) / 5).cast("long")).cast("int")).cast("int")


def drainage_stress(rain_mm: Column | str, capacity: Column | str) -> Column:
    return F.lit(100.0) * _c(rain_mm) / (_c(capacity) + F.lit(1.0))


def stress_level(stress: Column | str) -> Column:
    c = _c(stress)
    return F.when(c > 80, F.lit("CRITICAL")).when(c > 50, F.lit("HIGH")).otherwise(F.lit("OPTIMAL"))


def capacity_state(capacity: Column | str) -> Column:
    c = _c(capacity)
    return F.when(c < 40, F.lit("critical")).when(c < 50, F.lit("urgent")).otherwise(F.lit("normal"))


def ndvi_estimate(lat: Column | str, lon: Column | str, month: Column | int) -> Column:
    """Seasonal vegetation estimate by region: first match of the latitude and
    longitude tests, with a wet-season (June–October) and a dry-season value."""
    m = month if isinstance(month, Column) else F.lit(month)
    wet = m.between(6, 10)
    la, lo = _c(lat), _c(lon)
    return (
        F.when(la < 21, F.when(wet, 0.45).otherwise(0.25))
        .when(la > 23.5, F.when(wet, 0.20).otherwise(0.10))
        .when(lo < 70.5, F.when(wet, 0.12).otherwise(0.05))
        .otherwise(F.when(wet, 0.35).otherwise(0.18))
    )


def yyyymmdd_to_date(d: Column | str) -> Column:
    """Integer or text yyyyMMdd to a date; not a real date gives null."""
    return F.try_to_date(_c(d).cast("string"), "yyyyMMdd")


def event_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from parts; a missing month or day is 1, an impossible date null."""
    text = F.format_string(
        "%04d-%02d-%02d", _c(year), F.coalesce(_c(month), F.lit(1)), F.coalesce(_c(day), F.lit(1))
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def cyclic(value: Column | str, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2π·value/period."""
    angle = F.lit(2 * math.pi) * _c(value) / F.lit(period)
    return F.sin(angle), F.cos(angle)


def monsoon(month: Column | str, months: tuple[int, ...] = (6, 7, 8, 9)) -> Column:
    return _c(month).isin(*months)


def project_population(pop: Column | str, factor: float = 1.23) -> Column:
    """Census population projected by a growth factor, rounded half-even."""
    return F.bround(_c(pop) * F.lit(factor), 0).cast("long")
