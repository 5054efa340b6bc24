"""Places matched with stations, against every pair."""

from __future__ import annotations

import math
import random

from hourcast.operators.places import align_places


def km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def nearest(place, stations, max_km):
    near = [(km(place, s), s) for s in stations if km(place, s) <= max_km]
    return min((s for d, s in near if d <= min(near)[0] + 0.001), default=place)


def test_nearest_of_all_pairs(spark):
    rng = random.Random(1)
    centres = [(52.5, 13.4), (0.0, 180.0), (0.0, -180.0), (89.97, 0.0), (-89.98, 120.0), (-33.9, 151.2)]
    spread = lambda lat, lon, by: (max(-90.0, min(90.0, lat + rng.uniform(-by, by))), max(-180.0, min(180.0, lon + rng.uniform(-by, by))))
    stations = [spread(*rng.choice(centres), 0.2) for _ in range(150)]
    places = [spread(*rng.choice(centres), 0.3) for _ in range(400)]
    schema = "latitude double, longitude double"
    got = align_places(spark.createDataFrame(places, schema), spark.createDataFrame(stations * 2, schema), 10.0).collect()
    assert len(got) == len(places)
    assert all((r.latitude, r.longitude) == nearest((r.written_latitude, r.written_longitude), stations, 10.0) for r in got)
    assert 50 < sum(r.latitude != r.written_latitude for r in got) < 400


def test_ties_and_odd_rows(spark):
    schema = "latitude double, longitude double, n int"
    stations = [(10.0, 20.05), (10.0, 19.95), (None, 3.0), (float("nan"), 3.0), (95.0, 3.0)]
    rows = [(10.0, 20.0, 1), (10.0, 20.0, 1), (None, 3.0, 2), (float("nan"), 3.0, 3), (95.0, 3.0, 4), (50.0, 5.0, None)]
    got = align_places(spark.createDataFrame(rows, schema), spark.createDataFrame(stations, "latitude double, longitude double"), 10.0)
    assert got.columns == ["n", "latitude", "longitude", "written_latitude", "written_longitude"]
    found = sorted((str(r.n), str(r.latitude), str(r.longitude)) for r in got.collect())
    assert found == [
        ("1", "10.0", "19.95"),
        ("1", "10.0", "19.95"),
        ("2", "None", "3.0"),
        ("3", "nan", "3.0"),
        ("4", "95.0", "3.0"),
        ("None", "50.0", "5.0"),
    ]
    assert align_places(got.select("latitude", "longitude").limit(0), got.select("latitude", "longitude"), 10.0).count() == 0
