"""Time arithmetic in epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, unix_micros


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_start_micros(timestamp: str, period: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-length ``period``, in epoch microseconds."""
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(period)))
