"""End-to-end jobs over a folder of input tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one ``<name>.parquet`` per table),
performs any writes the job owns under the session's store folder (see
:mod:`hourcast.session`) and returns its result.  Where SQL can state the
result, the module beside the job carries that SQL as a DuckDB query over
views named after the input tables; the tests compare both.
"""
