"""The validation rules as DataFrame steps, for composing with ``df.transform``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.functions import quality


def drop_incomplete(df: DataFrame, required: Sequence[str] = quality.READING_FIELDS) -> DataFrame:
    """Keep rows with every ``required`` field present."""
    return df.filter(quality.all_present(tuple(required)))


def filter_ranges(
    df: DataFrame,
    temperature: tuple[float, float] = quality.TEMPERATURE_RANGE,
    humidity: tuple[float, float] = quality.HUMIDITY_RANGE,
) -> DataFrame:
    """Keep rows whose temperature and humidity lie in the ranges, bounds included (NaN fails)."""
    return df.filter(df["temperature"].between(*temperature) & df["humidity"].between(*humidity))


def validate(df: DataFrame) -> DataFrame:
    """The live rules: complete rows within both ranges."""
    return filter_ranges(drop_incomplete(df))
