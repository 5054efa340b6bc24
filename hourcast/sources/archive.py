"""Reading hourly archive documents from files.

Each file is one pretty-printed JSON document, so it is read whole
(``multiLine``) with the declared archive schema, never an inferred one
(inference would type whole-number humidity as an integer).  A multi-line
file is one task: archives scale by their number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.schemas import ARCHIVE_DOCUMENT


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``doc`` (the parsed document) for every JSON file under ``path``.

    The result feeds :func:`hourcast.operators.archive.unnest` like parsed
    table bodies do.  Unparsable files give a row with null fields.
    """
    docs = spark.read.schema(ARCHIVE_DOCUMENT).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    return docs.select(
        F.input_file_name().alias("file_name"),
        F.struct(*[F.col(f.name) for f in ARCHIVE_DOCUMENT.fields]).alias("doc"),
        F.lit(True).alias("readable"),
    )
