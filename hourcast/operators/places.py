"""Matching places that two sources write with slightly different coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Stations whose distances differ by less count as equally near.
SAME_DISTANCE_KM = 0.001


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether coordinates name a place: neither null, nor NaN, nor out of range."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def _with_position(places: DataFrame, prefix: str) -> DataFrame:
    """``places`` (latitude, longitude) once each, with their point on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    known = places.filter(on_earth(F.col("latitude"), F.col("longitude"))).select("latitude", "longitude").distinct()
    return known.select(
        F.col("latitude").alias(f"{prefix}_latitude"), F.col("longitude").alias(f"{prefix}_longitude"), point.alias(f"{prefix}_point")
    )


def nearest_stations(places: DataFrame, stations: DataFrame, max_km: float) -> DataFrame:
    """(place_latitude, place_longitude, station_latitude, station_longitude) of every place with a station near.

    Both inputs have latitude and longitude, and may repeat.  Distances are
    great-circle ones.  Of equally near stations the one with the least
    latitude, then the least longitude is taken.

    Space is cut into cubes with edges as long as ``max_km``, so a station
    only meets the places in its own cube and those around it.  The
    poles and the date line need no care this way.
    """
    edge = max_km / EARTH_RADIUS_KM * (1 + 1e-6)
    cube = lambda point: F.transform(point, lambda x: F.floor(x / edge))
    shifts = F.array(*(F.array(*(F.lit(s) for s in (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    around = F.transform(shifts, lambda shift: F.zip_with(cube(F.col("station_point")), shift, lambda a, b: a + b))
    near = _with_position(places, "place").withColumn("cube", cube(F.col("place_point"))).join(
        _with_position(stations, "station").withColumn("cube", F.explode(around)), "cube"
    )
    squares = F.zip_with("place_point", "station_point", lambda a, b: (a - b) * (a - b))
    chord = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))
    place = ["place_latitude", "place_longitude"]
    return (
        near.withColumn("km", 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0))))
        .filter(F.col("km") <= max_km)
        .withColumn("least_km", F.min("km").over(Window.partitionBy(*place)))
        .filter(F.col("km") <= F.col("least_km") + SAME_DISTANCE_KM)
        .groupBy(*place)
        .agg(F.min(F.struct("station_latitude", "station_longitude")).alias("station"))
        .select(*place, "station.*")
    )


def align_places(rows: DataFrame, stations: DataFrame, max_km: float) -> DataFrame:
    """``rows`` (latitude, longitude, ...) at the coordinates of the nearest station, if one is at most ``max_km`` away.

    ``written_latitude`` and ``written_longitude`` keep the coordinates from
    before.  Every row stays once, repeats and rows without a place too.
    """
    written = rows.withColumnsRenamed({"latitude": "written_latitude", "longitude": "written_longitude"})
    found = nearest_stations(rows, stations, max_km)
    same = (F.col("written_latitude") == F.col("place_latitude")) & (F.col("written_longitude") == F.col("place_longitude"))
    moved = lambda name: F.when(F.col("place_latitude").isNotNull(), F.col(f"station_{name}")).otherwise(F.col(f"written_{name}"))
    kept = [c for c in rows.columns if c not in ("latitude", "longitude")]
    return written.join(found, same, "left").select(
        *kept, moved("latitude").alias("latitude"), moved("longitude").alias("longitude"), "written_latitude", "written_longitude"
    )
