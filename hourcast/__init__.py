"""hourcast: weather-station time series on Spark.

Ingests live reading messages and hourly archive documents, validates them,
turns raw readings into gap-free hourly series per station, builds scaled
sliding-window training sets, trains and serves a small recurrent next-hour
temperature forecaster, and keeps model versions, metrics and forecasts as
plain tables.

Layout:

* ``functions``  column expressions (time handling, validation rules, JSON codecs)
* ``sources``    table, archive and topic readers and writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  Structured Streaming jobs over the message topic
* ``plans``      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"

STATION = ("latitude", "longitude")
