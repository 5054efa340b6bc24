"""Validation rules for readings, shared by the stream, the backfill and reports.

A reading is valid when all five fields are present, the temperature lies in
[-50, 60] °C and the humidity in [0, 100] %, bounds included.  NaN and the
infinities fail the range rules (Spark orders NaN above every number).
Coordinates are not range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_FIELDS = ("timestamp", "temperature", "humidity", "latitude", "longitude")

# Valid ranges, bounds included: temperature in °C, relative humidity in %.
TEMPERATURE_RANGE = (-50.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)

STATUS_VALID = "valid"
STATUS_MISSING = "missing"
STATUS_TEMPERATURE = "temperature"
STATUS_HUMIDITY = "humidity"


def all_present(fields=READING_FIELDS) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def temperature_ok(c: str = "temperature") -> Column:
    lo, hi = TEMPERATURE_RANGE
    return F.col(c).between(lo, hi)


def humidity_ok(c: str = "humidity") -> Column:
    lo, hi = HUMIDITY_RANGE
    return F.col(c).between(lo, hi)


def is_valid() -> Column:
    """True for a complete reading within both ranges, false otherwise (never null)."""
    return F.coalesce(all_present() & temperature_ok() & humidity_ok(), F.lit(False))


def status() -> Column:
    """The first failing rule, in order missing, temperature, humidity; else valid."""
    return (
        F.when(~all_present(), F.lit(STATUS_MISSING))
        .when(~temperature_ok(), F.lit(STATUS_TEMPERATURE))
        .when(~humidity_ok(), F.lit(STATUS_HUMIDITY))
        .otherwise(F.lit(STATUS_VALID))
    )


def nan_to_null(c: str) -> Column:
    """NaN as null, so that averages skip it like a missing value."""
    return F.when(~F.isnan(F.col(c)), F.col(c))
