"""JSON codecs for reading messages, current-conditions responses and archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.time import col_of, parse_local_datetime
from hourcast.schemas import ARCHIVE_DOCUMENT, CURRENT_RESPONSE, MESSAGE

MESSAGE_FIELDS = ("timestamp", "temperature", "humidity", "latitude", "longitude")


def parse_object(text: str | Column, schema: T.StructType) -> Column:
    """The text as a struct of ``schema``, or null unless the whole text is one JSON object.

    A JSON parser stops after the first object and ignores what follows it.
    The text is therefore read as the first of two array elements, and the
    second one holds the text's own hash, which nothing in the text can state.
    A field of the wrong type is null.
    """
    text = col_of(text)
    mark = F.xxhash64(text)
    array = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"end of text":'), mark.cast("string"), F.lit("}]")),
        T.ArrayType(T.StructType([*schema.fields, T.StructField("end of text", T.LongType())])),
        {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"},
    )
    whole = lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))["end of text"] == mark)
    fields = lambda o: F.when(o.isNotNull(), F.struct(*[o[f].alias(f) for f in schema.names]))
    # the lambda names the parsed array, so that it is parsed once
    return F.transform(F.array(array), lambda a: F.when(whole(a), fields(F.get(a, F.lit(0)))))[0]


def with_parsed(df: DataFrame, keep: Sequence[str], name: str, parsed: Column) -> DataFrame:
    """``keep`` columns plus ``parsed`` as ``name``, computed once for each row.

    The optimizer copies a projected column into every expression and filter
    that reads it; it doesn't do that with the output of a generator.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def _typed(message: Column) -> list[Column]:
    return [parse_local_datetime(message["timestamp"]).alias("timestamp")] + [
        message[f].alias(f) for f in MESSAGE_FIELDS[1:]
    ]


def decode_message(value: str | Column) -> Column:
    """Message bytes (or text) -> struct of the five typed reading fields.

    The value is read as UTF-8 JSON with a declared schema: extra fields are
    ignored, numbers may be whole, the strings "NaN" and "Infinity" and a bare
    NaN give those doubles, a field of the wrong type gives null, and text that
    is not one JSON object gives all nulls.  The timestamp text is parsed
    strictly as ``yyyy-MM-ddTHH:mm[:ss]``.
    """
    return F.struct(*_typed(parse_object(col_of(value).cast("string"), MESSAGE)))


def decoded_fields(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the five fields of :func:`decode_message`, parsing each message once."""
    parsed = with_parsed(df, keep, "_json", parse_object(F.col(value).cast("string"), MESSAGE))
    return parsed.select(*keep, *_typed(F.col("_json")))


def encode_message(
    timestamp: str | Column,
    temperature: str | Column,
    humidity: str | Column,
    latitude: str | Column,
    longitude: str | Column,
) -> Column:
    """The five fields -> a JSON object text with every key present (nulls written as null).

    A ``timestamp_ntz`` is written as ``yyyy-MM-ddTHH:mm:ss``; text is written as is.
    """
    ts = col_of(timestamp)
    return F.to_json(
        F.struct(
            ts.alias("timestamp"),
            col_of(temperature).alias("temperature"),
            col_of(humidity).alias("humidity"),
            col_of(latitude).alias("latitude"),
            col_of(longitude).alias("longitude"),
        ),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"},
    )


def parse_response(body: str | Column) -> Column:
    """Response body -> struct(latitude, longitude, current{time, temperature_2m, relative_humidity_2m}), or null."""
    return parse_object(body, CURRENT_RESPONSE)


def parse_archive(body: str | Column) -> Column:
    """Archive body -> struct(latitude, longitude, hourly{time[], temperature_2m[], relative_humidity_2m[]}), or null."""
    return parse_object(body, ARCHIVE_DOCUMENT)
