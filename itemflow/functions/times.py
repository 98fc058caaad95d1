"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _floor_micros(time: Column | str, interval_micros: int) -> Column:
    micros = unix_micros(time)
    return micros - pmod(micros, lit(interval_micros))


def utc_hour(time: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(time, HOUR_MICROS))


def utc_date(time: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        (_floor_micros(time, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time), "month")
