import json
import random
import tempfile

import pytest

from floodlens.plans import zones
from floodlens.sources.tables import read_table


def shapes(rng):
    """Made-up geometries of every kind, with holes, exact doubles and a tiny number."""
    def ring(n):
        return [(rng.uniform(-180, 180), rng.choice([rng.uniform(-90, 90), 1e-17, -0.1])) for _ in range(n)]

    return [("Polygon", [[ring(4), ring(5)]]), ("MultiPolygon", [[ring(4)], [ring(4), ring(4), ring(6)]]), ("LineString", [[ring(3)]]),
            ("MultiLineString", [[ring(2)], [ring(3)]]), ("Point", [[ring(1)]])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_layers_hold_the_tables_features(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    found = {(r.layer, r.feature_id): r for r in zones.map_layers(spark, data).collect()}
    density = {r.zone_id: r.density for r in zones.river_density(spark, data).collect()}
    areas = {(r.kind, r.zone_id): r for r in zones.valid_zone_layer(spark, data).collect()}
    rivers = {("river", r.river_id): r for r in read_table(spark, data, "rivers").collect() if r.waterway in ("river", "stream", "canal")}
    assert found.keys() == areas.keys() | rivers.keys()
    for key, r in found.items():
        source = areas.get(key) or rivers[key]
        assert (r.name, r.geometry) == (source.name, source.geometry)
        assert (r.density, r.waterway) == ((None, source.waterway) if key in rivers else (density[key[1]], None))
