"""Declared schemas of every table and message the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

STATION_FIELDS = [
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
]

READINGS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        *STATION_FIELDS,
    ]
)

# A live reading message as sent on the topic: UTF-8 JSON, all fields nullable.
MESSAGE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        *STATION_FIELDS,
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# An hourly archive document: parallel arrays aligned by position.
ARCHIVE_DOCUMENT = T.StructType(
    [
        *STATION_FIELDS,
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

# A current-conditions response from the weather service.
CURRENT_RESPONSE = T.StructType(
    [
        *STATION_FIELDS,
        T.StructField(
            "current",
            T.StructType(
                [
                    T.StructField("time", T.StringType()),
                    T.StructField("temperature_2m", T.DoubleType()),
                    T.StructField("relative_humidity_2m", T.DoubleType()),
                ]
            ),
        ),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ARCHIVE_FILES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("pred_ts", T.TimestampType()),
        T.StructField("predicted_temperature", T.DoubleType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("saved_at", T.StringType())]
)

MODEL_TENSORS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)

MODEL_SCALERS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("scaler", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("n_samples", T.LongType()),
    ]
)

MODEL_METRICS = T.StructType(
    [
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)

FORECAST_LOG = T.StructType(
    [
        T.StructField("pred_ts", T.TimestampType()),
        *STATION_FIELDS,
        T.StructField("target_ts", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("predicted_temperature", T.DoubleType()),
    ]
)

SCHEMAS = {
    "forecast_log": FORECAST_LOG,
    "readings": READINGS,
    "topic_records": TOPIC_RECORDS,
    "api_responses": API_RESPONSES,
    "archive_files": ARCHIVE_FILES,
    "predictions": PREDICTIONS,
    "model_versions": MODEL_VERSIONS,
    "model_tensors": MODEL_TENSORS,
    "model_scalers": MODEL_SCALERS,
    "model_metrics": MODEL_METRICS,
}
