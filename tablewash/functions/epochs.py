"""Convert epoch seconds to UTC dates and timestamps, regardless of the session time zone.

Values outside the years 1 to 9999 become null. Values that look like milliseconds are still
treated as seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, trunc, when

SECONDS_PER_DAY = 86_400

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_time(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    elapsed = _null_if_out_of_range(seconds) * expr("INTERVAL 1 SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(_null_if_out_of_range(seconds) / SECONDS_PER_DAY).cast("int")
    )


def epoch_month(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(epoch_day(seconds), "month")


def _null_if_out_of_range(seconds: Column) -> Column:
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
