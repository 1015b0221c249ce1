"""Each job with reference SQL beside it must equal that SQL run in DuckDB,
on the sf0.01 tables and on the small odd tables (nulls, repeats, hot keys)."""

import importlib
import os

import pytest

from tests.oracle import compare

MODULES = ["weather", "live", "history", "feeds", "cityflood", "places", "rasters", "zones", "regional", "features", "readings"]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(f"floodlens.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((name, attr[:-4].lower(), attr))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,func,sql", PAIRS, ids=[f"{m}.{f}" for m, f, _ in PAIRS])
def test_matches_reference_sql(spark, data_root, folder, module, func, sql):
    mod = importlib.import_module(f"floodlens.plans.{module}")
    data = os.path.join(data_root, folder)
    compare(getattr(mod, func)(spark, data), getattr(mod, sql), data, rel=1e-7, abs_=1e-9)
