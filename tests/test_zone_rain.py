"""Rain and flood rules per zone, on small made-up tables and against plain recomputation."""

import os

from floodlens.plans import history, zones


def square(x: float, y: float, side: float) -> tuple:
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return ("Polygon", [[ring]])


def test_climatology_weighs_years_equally_and_takes_the_first_usable_file(spark, tmp_path):
    spark.createDataFrame(
        [(1, "A", "watershed", square(70.0, 20.0, 2.0)), (2, "B", "watershed", square(80.0, 20.0, 1.0))],
        "zone_id long, name string, kind string, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>",
    ).write.parquet(f"{tmp_path}/zones.parquet")

    def tile(i, name, cells):
        return (i, name, 70.0, 22.0, 1.0, 1.0, 2, 2, -1.0, cells)

    spark.createDataFrame([
        tile(5, "p.2020.07.tif", [1.0, 3.0, -1.0, float("nan")]),  # mean of the two valid cells: 2
        tile(6, "p.2020.07.tif", [9.0] * 4),                       # surplus copy
        tile(1, "p.2020.07.tif", [9.0] * 3),                       # wrong cell count
        tile(2, ".p.2020.07.tif", [9.0] * 4),                      # hidden
        tile(7, "p_2021_07.tif", [4.0] * 4),
        tile(8, "p.2022.07.tif", [-5.0] * 4),                      # no valid cell: not a year
        tile(9, "p.2021.13.tif", [9.0] * 4),                       # no such month
    ], "tile_id long, file_name string, x0 double, y0 double, dx double, dy double, n_rows int, n_cols int, nodata double, "
       "cells array<float>").write.parquet(f"{tmp_path}/rain_month_tiles.parquet")
    got = {(r.zone_id, r.month): r for r in zones.zone_rain_climatology(spark, str(tmp_path)).collect()}
    assert len(got) == 24
    july = got[1, 7]
    assert (july.years, july.mean_mm, july.min_mm, july.max_mm) == (2, 3.0, 2.0, 4.0)
    assert abs(july.stddev_mm - 2 ** 0.5) < 1e-12
    assert all(r.years == 0 and r.mean_mm is None for k, r in got.items() if k != (1, 7))


def test_rule_skill_counts_state_days(spark, data_dir):
    got = {r.rule: r for r in zones.flood_rule_skill(spark, data_dir).collect()}
    homes = {}
    for r in zones.station_states(spark, data_dir).collect():
        homes.setdefault(r.station_id, set()).add(r.state)
    recorded = {(r.state, int(r.date.strftime("%Y%m%d"))) for r in zones.flood_event_days(spark, data_dir).collect()}
    days = {}
    for r in history.flood_label_presets(spark, data_dir).collect():
        for state in homes.get(r.station_id, ()):
            seen = days.setdefault((state, r.date), dict.fromkeys(history.PRESET_LABEL_COLUMNS, 0))
            for c in seen:
                seen[c] = max(seen[c], r[c])
    assert len(got) == 6 and sorted(r.rank for r in got.values()) == [1, 2, 3, 4, 5, 6]
    for c in history.PRESET_LABEL_COLUMNS:
        r = got[c.removesuffix("_label")]
        hits = sum(v[c] for k, v in days.items() if k in recorded)
        misses = sum(1 - v[c] for k, v in days.items() if k in recorded)
        alarms = sum(v[c] for k, v in days.items() if k not in recorded)
        assert (r.hits, r.misses, r.false_alarms, r.quiet_days) == (hits, misses, alarms, len(days) - hits - misses - alarms)
        assert r.csi == (hits / (hits + misses + alarms) if hits + misses + alarms else None)


def test_scaled_watershed_features_lie_between_0_and_1(spark, data_dir):
    rows = zones.watershed_features_scaled(spark, data_dir).collect()
    assert len(rows) == zones.valid_zone_layer(spark, data_dir, "watershed").count()
    for name in zones.SCALED.values():
        values = [r[name] for r in rows if r[name] is not None]
        assert not values or (min(values), max(values)) == (0.0, 1.0)
