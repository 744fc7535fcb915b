"""Arithmetic on local timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values using the session
time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    to_date,
    trunc,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def event_year(time: Column | str = "start_time") -> Column:
    """Extract the local calendar year as a ``bigint`` column named ``year``."""
    return F.year(time).cast("bigint").alias("year")


def in_year(time: Column, year: int) -> Column:
    """Return whether the timestamp is in ``year``, using a range to allow predicate pushdown."""
    start, end = (
        expr(f"make_timestamp_ntz({y}, 1, 1, 0, 0, 0)") for y in (year, year + 1)
    )
    return (time >= start) & (time < end)


def month_of(time: Column | str = "start_time") -> Column:
    """Return the first day of the calendar month as a column named ``month``."""
    return trunc(to_date(time), "month").alias("month")


def hour_start(time: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def clock_micros(time: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the same clock."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every ``bigint``."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, rounded towards negative infinity."""
    return floor_divide(micros_between(start, end), SECOND)
