"""Zone-free time arithmetic.

Readings carry station wall-clock time as ``timestamp_ntz``; audit columns
carry UTC instants as ``timestamp``.  Spark's ``date_trunc`` returns a zoned
timestamp and ``timestamp_diff`` on ``timestamp_ntz`` goes through the session
time zone, so both can shift a wall-clock hour on a daylight-saving day.  The
helpers here only use field extraction, interval addition and epoch offsets,
which do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
ONE_HOUR = "INTERVAL 1 HOUR"

# A wire or archive time: yyyy-MM-ddTHH:mm with optional :ss, nothing else.
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def one_hour() -> Column:
    return F.expr(ONE_HOUR)


def parse_local_datetime(text: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss]`` as a zoneless timestamp; anything else is null.

    The pattern guard rejects other shapes that a plain cast would accept
    (a date alone, a space separator, a zone suffix); ``try_cast`` turns
    impossible dates such as month 13 into null instead of failing under ANSI.
    """
    t = col_of(text)
    return F.when(t.rlike(LOCAL_DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def hour_start(ts: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to its hour, keeping it zoneless."""
    t = col_of(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock time read as UTC."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def ntz_epoch_hours(ts: str | Column) -> Column:
    """Whole hours from the epoch to a wall-clock time read as UTC."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 24 + F.hour(t)


def utc_wall_clock(ts: str | Column) -> Column:
    """A zoned ``timestamp`` as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts)), epoch_ntz())


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a zoned ``timestamp``, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(col_of(ts)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(col_of(ts)).cast("int")


def version_stamp(utc_time: str | Column) -> Column:
    """Compact sortable version id ``yyyyMMdd'T'HHmmss'Z'`` of a UTC wall-clock time.

    A ``timestamp_ntz`` is formatted as is; a zoned ``timestamp`` must be
    passed through :func:`utc_wall_clock` first.
    """
    # date_format would move a time that the session time zone skips
    text = F.substring(col_of(utc_time).cast("string"), 1, 19)
    return F.concat(F.translate(text, " -:", "T"), F.lit("Z"))
