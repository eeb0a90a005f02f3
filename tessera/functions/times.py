"""Fix-time parsing and ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fix times are 19 characters, 24-hour clock.
GPS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_gps_time(col: Column) -> Column:
    """Parsed fix time, or NULL when the text is not a valid yyyy-MM-dd HH:mm:ss."""
    return F.try_to_timestamp(col, F.lit(GPS_TIME_FORMAT))


def time_order(col: Column) -> list[Column]:
    """Sort expressions putting valid times first in time order and unparsable ones last,
    tied among themselves.

    A time that parses with the strict fixed-width pattern is in canonical
    form, so its text sorts chronologically and the order does not depend on
    the session time zone.
    """
    return [F.when(parse_gps_time(col).isNotNull(), col).asc_nulls_last()]


def time_rank(col: Column) -> Column:
    """An ascending comparable value for the same order (NULLs, i.e. unparsable, last)."""
    valid = parse_gps_time(col).isNotNull()
    return F.struct((~valid).alias("u"), F.when(valid, col).alias("t"))


def epoch_millis_utc(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC, sub-millisecond part truncated.

    The difference of two zone-less timestamps does not depend on the session
    time zone, unlike a cast to TIMESTAMP.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts.cast("timestamp_ntz"))
    return F.floor(micros / 1000).cast("bigint")
