"""Conversions between UTC timestamps and epoch time, independent of the session time zone."""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_seconds(seconds: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def to_micros(timestamp: Column) -> Column:
    return ((timestamp - expr(_EPOCH)).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast(
        "long"
    )


def to_seconds(timestamp: Column) -> Column:
    return (timestamp - expr(_EPOCH)).cast("long")


def datetime_to_seconds(dt: datetime) -> int:
    return calendar.timegm(dt.utctimetuple())
