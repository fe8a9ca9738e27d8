"""Event-time helpers that are independent of the session time zone.

Event times are instants; the fleet reports in UTC. Calendar parts are computed
from epoch microseconds so a session configured for another zone still gets
UTC days, hours and minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
#: Units in which senders count event times.
SECONDS, MILLISECONDS = "seconds", "milliseconds"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(count, unit: str) -> Column:
    """An int64 epoch count in ``unit`` as milliseconds; NULL where that no longer fits."""
    if unit not in (SECONDS, MILLISECONDS):
        raise ValueError(f"unknown time unit {unit!r}")
    return _col(count) if unit == MILLISECONDS else F.try_multiply(_col(count), F.lit(1000).cast("bigint"))


def epoch_millis_to_time(millis) -> Column:
    """int64 epoch milliseconds to an event time; NULL outside the years 1 to 9999."""
    return F.when(_col(millis).between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(_col(millis)))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def _micros_of_day(ts) -> Column:
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))


def utc_hour(ts) -> Column:
    return F.floor(_micros_of_day(ts) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_minute(ts) -> Column:
    return F.floor(F.pmod(_micros_of_day(ts), F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")


def utc_second(ts) -> Column:
    return F.floor(F.pmod(_micros_of_day(ts), F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int")


def utc_parts(ts, grain: str = "second") -> list[Column]:
    """year, month, day, hour, minute, second of ``ts`` in UTC, cut at ``grain``."""
    order = ["year", "month", "day", "hour", "minute", "second"]
    if grain not in order:
        raise ValueError(f"unknown grain {grain!r}")
    d = utc_date(ts)
    parts = {
        "year": F.year(d).alias("year"),
        "month": F.month(d).alias("month"),
        "day": F.dayofmonth(d).alias("day"),
        "hour": utc_hour(ts).alias("hour"),
        "minute": utc_minute(ts).alias("minute"),
        "second": utc_second(ts).alias("second"),
    }
    return [parts[p] for p in order[: order.index(grain) + 1]]


def truncate_micros(ts, unit_micros: int) -> Column:
    """Floor an instant to a multiple of ``unit_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)) * F.lit(unit_micros))
